"""Column expressions shared by the operators.  All are JVM built-ins, so they
stay inside whole-stage code generation."""
