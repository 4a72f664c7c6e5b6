"""The reports and the reusable steps they are made of.

Every operator takes DataFrames and returns a DataFrame. None reads files,
collects rows, caches or changes session settings; periods, statuses and
thresholds are plain parameters.
"""
