"""Binary classification: preparing features, fitting logistic models and judging them.

Features stay ordinary numeric columns, so that scaling and scoring run in generated code and work
on streams. They become a vector only where MLlib needs one.
"""
