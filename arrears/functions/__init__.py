"""Spark SQL expression builders.

Every function takes and returns SQL expression strings, for use in ``selectExpr``, ``where`` or
``functions.expr``. Feature tables have hundreds of expressions, and a string reaches the JVM in one
Py4J call, whereas ``Column`` arithmetic needs several calls per operator.
"""
