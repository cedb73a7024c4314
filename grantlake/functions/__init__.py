"""Reusable row-level Column expressions that run entirely in the JVM."""
