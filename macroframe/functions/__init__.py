"""Column expressions. All run in the JVM except the ``spline`` and ``nelson_siegel`` fits, which use Python UDFs."""
