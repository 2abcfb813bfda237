"""Skew-tolerant DataFrame operators that are independent of the business table schemas."""
