"""Column expressions shared by the decoders and jobs (all JVM-side built-ins)."""
