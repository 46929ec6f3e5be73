"""Column expressions shared by operators: dates, money, text and labels.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""
