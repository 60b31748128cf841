"""Column-expression helpers: every function here returns a Spark Column built
from built-in functions, so it stays inside whole-stage code generation."""
