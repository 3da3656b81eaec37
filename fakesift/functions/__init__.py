"""Column expressions built from native Spark functions that run entirely in the JVM."""
