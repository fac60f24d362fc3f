"""Stored complaint documents: grouping by case and tagging file types.

The signature table is a fixed list of leading-byte patterns (ten rows); each
document's leading bytes are compared with every signature and the longest
match wins. Only the first bytes of each document are read
into the comparison, never the whole content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def documents_by_case(files: DataFrame, blobs: DataFrame) -> DataFrame:
    """One row per stored file with a blob: its bytes under `case_code/<base name of path>`.

    Files with a NULL path or no blob give no row; repeated file rows repeat.
    """
    f = files.where(F.col("path").isNotNull()).select("filing_year", "id", "case_code", "path")
    doc_name = F.substring_index("path", "/", -1)
    return f.join(blobs.select("path", "content"), "path").select(
        "filing_year",
        "id",
        "case_code",
        doc_name.alias("doc_name"),
        F.concat_ws("/", "case_code", doc_name).alias("target"),
        "content",
    )


def write_documents_by_case(docs: DataFrame, target: str) -> None:
    """Write documents grouped by case, replacing earlier output.

    Rows are range-partitioned and sorted on (case_code, doc_name), so each
    case's documents are contiguous, in one file or a run of consecutive files,
    and a case with very many documents is split over several tasks. A folder
    per case would mean millions of tiny folders on a large store.
    """
    docs.repartitionByRange("case_code", "doc_name").sortWithinPartitions("case_code", "doc_name").write.mode(
        "overwrite"
    ).parquet(target)


def file_type(content: str, signatures: DataFrame) -> F.Column:
    """The longest signature a document begins with, as (ext, magic_hex); NULL without any.

    Among equally long matches the smallest ext wins. The signature list is short and
    fixed, so it becomes one expression and documents are only scanned.
    """
    known = [(len(r.magic_hex) // 2, r.ext, r.magic_hex) for r in signatures.collect() if r.magic_hex]
    known.sort(key=lambda k: (-k[0], k[1] is not None, k[1] or ""))
    found = F.lit(None).cast("struct<ext:string,magic_hex:string>")
    for size, ext, magic in reversed(known):
        pair = F.struct(F.lit(ext).cast("string").alias("ext"), F.lit(magic).alias("magic_hex"))
        found = F.when(F.hex(F.substring(content, 1, size)) == magic.upper(), pair).otherwise(found)
    return found


def tag_types(blobs: DataFrame, signatures: DataFrame) -> DataFrame:
    """Tag each blob with the extension of its longest matching leading-byte signature."""
    tagged = blobs.select("path", file_type("content", signatures).alias("w"))
    return tagged.select("path", "w.ext", "w.magic_hex")


def type_counts(blobs: DataFrame, signatures: DataFrame) -> DataFrame:
    """Documents and total bytes per detected type (NULL for unrecognised)."""
    sizes = blobs.select(file_type("content", signatures)["ext"].alias("ext"), F.length("content").alias("_bytes"))
    return sizes.groupBy("ext").agg(
        F.count(F.lit(1)).alias("documents"), F.sum("_bytes").cast("bigint").alias("total_bytes")
    )


def documents_without_content(files: DataFrame, blobs: DataFrame) -> DataFrame:
    """File rows whose download failed (no path) or whose path has no stored bytes."""
    paths = blobs.select("path").distinct().withColumn("_has", F.lit(True))
    f = files.join(paths, "path", "left")
    reason = F.when(F.col("path").isNull(), "no_path").when(F.col("_has").isNull(), "no_blob")
    return f.select("filing_year", "id", "case_code", "url", reason.alias("reason")).where(F.col("reason").isNotNull())
