"""Column expressions over the nested record model; all run JVM-side except NFD."""
