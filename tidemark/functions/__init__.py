"""Column expressions shared by the operators (JSON access, lenient numbers, times)."""
