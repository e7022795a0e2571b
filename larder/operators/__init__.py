"""The library's transformations: functions that take DataFrames and return a DataFrame."""
