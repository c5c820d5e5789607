"""Reports over the star schema.

Unless a report states otherwise, string comparisons are exact, nulls form their own group, returns
count as negative values, and monetary amounts are summed exactly and then rounded to cents.
"""
