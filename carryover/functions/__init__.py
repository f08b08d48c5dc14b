"""Column expressions for fields, times and amounts. All are evaluated natively in the JVM.

Arguments of type `str` are SQL expressions, usually just a column name.
"""
