"""The report job: its parameters, the cleaned table it builds, and its execution modes."""
