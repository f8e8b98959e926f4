"""PNG and JPEG column expressions, backed by the Java runtime's codecs so they run in the executor JVM."""

from __future__ import annotations

import io
import os
import subprocess
import threading
import weakref
import zipfile
from functools import cache
from importlib import resources
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from pixverdict.functions.columns import ColumnOrName, col
from pixverdict.runtime import create_artifact_folder
from pixverdict.schemas import IMAGE_TYPE

JPEG_QUALITY = 75
# Error message prefix for an image that may be valid but whose pixel data does not fit in a row.
IMAGE_TOO_LARGE_ERROR = "image too large"

_JAVA_UDFS = {
    "pixverdict_decode": (
        "pixverdict.ImageCodec$Decode",
        f"struct<format:string,image:{IMAGE_TYPE},error:string>",
    ),
    "pixverdict_encode_jpeg": ("pixverdict.ImageCodec$EncodeJpeg", "binary"),
    "pixverdict_crop": ("pixverdict.ImageCodec$Crop", IMAGE_TYPE),
    "pixverdict_pack": ("pixverdict.ImageCodec$Pack", IMAGE_TYPE),
    "pixverdict_unpack": ("pixverdict.ImageCodec$Unpack", IMAGE_TYPE),
}

_registered_sessions: weakref.WeakSet = weakref.WeakSet()
_registration_lock = threading.Lock()


@cache
def codec_jar() -> bytes:
    """Compile the UDFs with Spark's JDK and return the JAR. On hosts without a JDK, pass this JAR via ``--jars``."""
    java = SparkSession.active()._jvm.java
    compiler = Path(java.lang.System.getProperty("java.home")) / "bin" / "javac"
    if not compiler.exists():
        raise RuntimeError(
            "no Java compiler: run `python -m pixverdict build-codec` elsewhere and use --jars"
        )
    classpath = [
        java.lang.Class.forName(name)
        .getProtectionDomain()
        .getCodeSource()
        .getLocation()
        .toURI()
        .getPath()
        for name in ("org.apache.spark.sql.Row", "scala.Option")
    ]
    build_dir = create_artifact_folder()
    source = build_dir / "ImageCodec.java"
    source.write_bytes(resources.files(__package__).joinpath(source.name).read_bytes())
    options = [
        "-J-XX:TieredStopAtLevel=1",
        "-proc:none",
        "-nowarn",
        "-cp",
        os.pathsep.join(classpath),
    ]
    subprocess.run([compiler, *options, "-d", build_dir, source], check=True)
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as jar:
        for class_file in build_dir.rglob("*.class"):
            jar.write(class_file, class_file.relative_to(build_dir))
    return buffer.getvalue()


def _try_to_register(spark: SparkSession) -> AnalysisException | None:
    try:
        for name, (java_class, return_type) in _JAVA_UDFS.items():
            spark.udf.registerJavaFunction(name, java_class, return_type)
    except AnalysisException as error:
        return error
    return None


def register_codec(spark: SparkSession) -> None:
    """Register the UDFs with the session, compiling them first unless they were supplied via ``--jars``."""
    with _registration_lock:
        if spark in _registered_sessions:
            return
        # Classes built for an earlier session still load on the driver, but not on this session's executors.
        if codec_jar.cache_info().currsize or _try_to_register(spark):
            artifact_dir = create_artifact_folder()
            jar = artifact_dir / f"{artifact_dir.name}.jar"
            jar.write_bytes(codec_jar())
            spark.sql(f'ADD JAR "{jar.as_uri()}"')
            if error := _try_to_register(spark):
                raise error
        _registered_sessions.add(spark)


def decode(content: ColumnOrName) -> Column:
    """Decode image bytes into ``struct<format, image, error>``. Requires ``register_codec``.

    Only complete PNG and JPEG files are supported. Greyscale and palette images are expanded to RGB, alpha is dropped,
    and no gamma correction is applied.
    """
    return F.call_function("pixverdict_decode", col(content))


def encode_jpeg(image: ColumnOrName, quality: int = JPEG_QUALITY) -> Column:
    """Encode as a three-channel JPEG, or null if a dimension exceeds the JPEG limit. Requires ``register_codec``."""
    return F.call_function("pixverdict_encode_jpeg", col(image), F.lit(quality))


def pack(image: ColumnOrName) -> Column:
    """Losslessly re-encode the image's pixels so they compress well. Requires ``register_codec``."""
    return F.call_function("pixverdict_pack", col(image))


def unpack_image(packed: ColumnOrName) -> Column:
    """Restore the exact original image from the output of ``pack``. Requires ``register_codec``."""
    return F.call_function("pixverdict_unpack", col(packed))
