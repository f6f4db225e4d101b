"""Reference SQL for the HR jobs, written independently of the Spark code.

Each constant is a complete DuckDB query over the source tables registered
as views under their own names (``proj_stg``).  Tests run both and compare
the results as multisets.  The shared prefix ``HR_TABLES`` states the lookups
in plain SQL: window numbering instead of distributed keys.
"""

HR_TABLES = """
WITH
job AS (
  SELECT CAST(row_number() OVER (ORDER BY job_title ASC NULLS LAST) AS INTEGER) AS job_id, job_title
  FROM (SELECT DISTINCT job_title FROM proj_stg) t),
education_level AS (
  SELECT CAST(row_number() OVER (ORDER BY level ASC NULLS LAST) AS INTEGER) AS id, level
  FROM (SELECT DISTINCT education_lvl AS level FROM proj_stg) t),
location AS (
  SELECT CAST(row_number() OVER (ORDER BY loc_name ASC NULLS LAST) AS INTEGER) AS loc_id, loc_name
  FROM (SELECT DISTINCT location AS loc_name FROM proj_stg) t),
salary AS (SELECT DISTINCT emp_id, start_dt, salary AS amount FROM proj_stg)
"""

HR_JOB = HR_TABLES + "SELECT job_id, job_title FROM job"
HR_EDUCATION_LEVEL = HR_TABLES + "SELECT id, level FROM education_level"
HR_LOCATION = HR_TABLES + "SELECT loc_id, loc_name FROM location"
HR_SALARY = HR_TABLES + "SELECT * FROM salary"

HR_JOB_INSERT = HR_TABLES + """
SELECT job_id, job_title FROM job
UNION ALL SELECT CAST(coalesce((SELECT max(job_id) FROM job), 0) + 1 AS INTEGER), 'Web programmer'
"""
HR_JOB_UPDATE = HR_TABLES + """
SELECT job_id, job_title FROM job
UNION ALL SELECT CAST(coalesce((SELECT max(job_id) FROM job), 0) + 1 AS INTEGER), 'Web developer'
"""
HR_JOB_DELETE = HR_TABLES + "SELECT job_id, job_title FROM job"

HR_STAGING_VALIDATE = """
WITH repeated AS (
  SELECT emp_id, start_dt FROM proj_stg GROUP BY emp_id, start_dt HAVING count(*) > 1),
flagged AS (
  SELECT s.*, (r.emp_id IS NOT NULL OR r.start_dt IS NOT NULL) AS is_repeated
  FROM proj_stg s LEFT JOIN repeated r
    ON s.emp_id IS NOT DISTINCT FROM r.emp_id AND s.start_dt IS NOT DISTINCT FROM r.start_dt),
rules AS (
  SELECT *, 'null_key' AS rule FROM flagged WHERE emp_id IS NULL OR start_dt IS NULL
  UNION ALL SELECT *, 'repeated_key' FROM flagged WHERE is_repeated
  UNION ALL SELECT *, 'too_long:emp_id' FROM flagged WHERE length(rtrim(emp_id, ' ')) > 8
  UNION ALL SELECT *, 'too_long:emp_nm' FROM flagged WHERE length(rtrim(emp_nm, ' ')) > 50
  UNION ALL SELECT *, 'too_long:email' FROM flagged WHERE length(rtrim(email, ' ')) > 100
  UNION ALL SELECT *, 'too_long:job_title' FROM flagged WHERE length(rtrim(job_title, ' ')) > 100
  UNION ALL SELECT *, 'too_long:department_nm' FROM flagged WHERE length(rtrim(department_nm, ' ')) > 50
  UNION ALL SELECT *, 'too_long:manager' FROM flagged WHERE length(rtrim(manager, ' ')) > 50
  UNION ALL SELECT *, 'too_long:location' FROM flagged WHERE length(rtrim(location, ' ')) > 50
  UNION ALL SELECT *, 'too_long:address' FROM flagged WHERE length(rtrim(address, ' ')) > 100
  UNION ALL SELECT *, 'too_long:city' FROM flagged WHERE length(rtrim(city, ' ')) > 50
  UNION ALL SELECT *, 'too_long:state' FROM flagged WHERE length(rtrim(state, ' ')) > 2
  UNION ALL SELECT *, 'too_long:education_lvl' FROM flagged WHERE length(rtrim(education_lvl, ' ')) > 50)
SELECT emp_id, emp_nm, email, hire_dt, job_title, salary, department_nm, manager, start_dt, end_dt,
       location, address, city, state, education_lvl, rule
FROM rules
"""

# Query name -> reference SQL.
REFERENCE_SQL = {
}
