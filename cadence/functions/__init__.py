"""Column expressions shared by the builders; every one runs inside Spark's generated code."""

from cadence.functions.columns import *
