"""Column expressions shared by the operators: calendar arithmetic, hour keys, rounding."""

from cabflow.functions.expressions import *
