"""Machine learning models for customers, products and orders.

Predictive models use the end of the history as a holdout set, train on the earlier data, and
report the actual outcome alongside each prediction.
"""
