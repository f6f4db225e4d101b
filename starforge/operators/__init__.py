"""Warehouse-modelling operators: DataFrame in, DataFrame out."""
