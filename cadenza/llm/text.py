"""Tables, words and intermediate results shared by the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadenza.session import shared_dir

#: Maps UTF-8 bytes to lower case and every ASCII byte but letters and digits to a blank.
#: Bytes above 0x7F stay, so accented letters and other scripts remain part of words.
_WORD_BYTES = bytes(b if b > 0x7F else ord(chr(b).lower()) if chr(b).isalnum() else 0x20 for b in range(256))


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The Parquet table ``name`` below the folder ``path``."""
    return spark.read.parquet(f"{path.rstrip('/')}/{name}.parquet")


def folded_words(text: bytes) -> list[bytes]:
    """Words of UTF-8 ``text``: runs of ASCII letters, digits and non-ASCII characters, A-Z in lower case."""
    return text.translate(_WORD_BYTES).split()


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """``frame`` written once to the cluster's shared folder and read back.

    Later steps that use it more than once don't recompute it, lost executors
    don't lose it, and Spark knows its real size when it plans joins.
    """
    folder = shared_dir(frame.sparkSession, purpose)
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)
