"""Column expressions shared by the jobs. All run natively in the JVM, without Python UDFs."""
