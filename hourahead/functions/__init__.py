"""Column expressions for missing values, timestamps, scaling, error metrics and parsing.

Arguments of type ``str`` are column names or Spark SQL expressions.
"""
