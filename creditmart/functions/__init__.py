"""Column expressions: text parsing, delinquency maths and the month calendar."""
