"""Distributed operators that Spark does not provide, each robust to heavy key skew."""
