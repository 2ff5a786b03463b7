"""``DataFrame -> DataFrame`` operators. They take column names and assume no particular schema.

All operators treat null as a regular grouping key. Column names that start with an underscore are
reserved for the operators' temporary columns.
"""
