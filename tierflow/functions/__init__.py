"""Column-level building blocks: parsing, money arithmetic, text clean-up,
masking and the state-to-region lookup.  All return JVM-side ``Column``
expressions, so they run inside whole-stage code generation."""
