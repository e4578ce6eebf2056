"""Column expressions for vertex coloring, seeded hashing, line parsing and graph metrics. All run in the JVM."""
