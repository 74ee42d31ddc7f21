"""Column expressions and generic distributed building blocks shared by the operators."""
