"""Column -> Column building blocks. Everything here except ``html`` stays inside
the JVM, so the expressions fuse into whole-stage generated code."""
