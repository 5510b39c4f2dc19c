"""Column expressions that parse raw text into typed values. All run natively in the JVM."""
