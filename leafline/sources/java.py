"""Compile this package's two Java helper classes with Spark's bundled Janino compiler, so no JDK is required."""

from __future__ import annotations

from functools import cache
from importlib import resources

from py4j.java_gateway import JavaObject
from pyspark import SparkContext


def get_class_bytecode(context: SparkContext, name: str) -> bytes:
    return bytes(_get_compiler(context, name).getBytecodes()[name])


def new_instance(context: SparkContext, name: str) -> JavaObject:
    """Instantiate the named class in the driver JVM."""
    return _get_compiler(context, name).getClassLoader().loadClass(name).newInstance()


@cache
def _get_compiler(context: SparkContext, name: str) -> JavaObject:
    compiler = context._jvm.org.codehaus.janino.SimpleCompiler()
    compiler.cook(resources.files(__package__).joinpath(f"{name}.java").read_text())
    return compiler
