"""Small Java UDFs for features Spark lacks: JPEG processing, file I/O by name, full listings and JSON formatting.

They use libraries bundled with every Spark installation, so image bytes never leave the JVM and
executors need no Python packages. The Java sources in this package are compiled on first use by
Janino, the compiler that ships with Spark; it supports neither lambdas nor generic method signatures.
"""

import io
import zipfile
from functools import cache
from importlib import resources

from py4j.java_gateway import JavaObject
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platework import storage
from platework.scratch import application_scratch_path

# Maps each Java source file to the source file it depends on.
_PARENT_SOURCES = {
    "Jpeg": "RowFunction",
    "Json": "RowFunction",
    "Store": "RowFunction",
    "Regions": "Jpeg",
}


def call_java(
    name: str, return_type: str, *cols: Column, setup: tuple[JavaObject, ...] = ()
) -> Column:
    """Apply the Java UDF named ``Source.Class`` to a struct of ``cols``, passing ``setup`` to its constructor."""
    row = F.struct(*(col.alias(f"_{i}") for i, col in enumerate(cols)))
    return Column(_new_java_instance(name, setup).of(row._jc, return_type)).alias(
        name.split(".")[1].lower()
    )


def flat_map_java(
    name: str, schema: str, df: DataFrame, setup: tuple[JavaObject, ...] = ()
) -> DataFrame:
    """Flat-map ``df`` with the Java function named ``Source.Class``, streaming any number of rows per input row."""
    sql = df.sparkSession._jvm.org.apache.spark.sql
    encoder = sql.Encoders.row(sql.types.StructType.fromDDL(schema))
    return DataFrame(
        df._jdf.flatMap(_new_java_instance(name, setup), encoder), df.sparkSession
    )


def compile_java(
    spark: SparkSession, source_code: str, parent_loader: JavaObject | None = None
) -> JavaObject:
    """Compile Java source code, distribute its classes to the executors and return their class loader."""
    compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
    if parent_loader:
        compiler.setParentClassLoader(parent_loader)
    compiler.cook(source_code)
    jar = io.BytesIO()
    with zipfile.ZipFile(jar, "w") as archive:
        for class_name, bytecode in compiler.getBytecodes().items():
            archive.writestr(class_name.replace(".", "/") + ".class", bytecode)
    jar_path = application_scratch_path(spark, "classes") + ".jar"
    storage.write_bytes(spark, jar_path, jar.getvalue())
    spark.sparkContext._jsc.addJar(storage.uri(spark, jar_path))
    return compiler.getClassLoader()


def _new_java_instance(name: str, setup: tuple[JavaObject, ...]) -> JavaObject:
    sc = SparkSession.active().sparkContext
    source_name, class_name = name.split(".")
    constructor = (
        _get_class_loader(sc, source_name)
        .loadClass(f"platework.{source_name}${class_name}")
        .getConstructors()[0]
    )
    constructor_args = sc._gateway.new_array(sc._jvm.Object, len(setup))
    constructor_args[:] = setup
    return constructor.newInstance(constructor_args)


@cache
def _get_class_loader(sc: SparkContext, source_name: str) -> JavaObject:
    parent_loader = (
        _get_class_loader(sc, _PARENT_SOURCES[source_name])
        if source_name in _PARENT_SOURCES
        else None
    )
    source_code = (
        resources.files(__name__).joinpath(f"{source_name}.java").read_text("utf-8")
    )
    return compile_java(SparkSession.active(), source_code, parent_loader)
