"""Split CSV files into numbered records, each paired with its own file's header.

Spark's CSV reader applies one header to every file in a folder by position, does not report a record's field
count, and reads each file in a single task in multiline mode. Exports are therefore read as text: small files
whole and without a shuffle, large files in parallel splits.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwash.skew import (
    OrderedGroups,
    broadcast_if_small,
    count_before,
    last_before,
    sum_before,
)
from panelwash.sources.files import FileNameResolver
from panelwash.sources.scratch import checkpoint

WHOLE_FILE_BYTES = 16 * 2**20

_LINES_PER_BLOCK = 5_000
_BYTE_ORDER_MARK_BYTES = 3
_COMPRESSED_SUFFIX_PATTERN = r"\.(gz|bz2|zst)\z"

# A quote opens a quoted field only at the start of a field and is a literal elsewhere. Possessive quantifiers
# prevent backtracking, keeping match time linear and stack depth constant for any field length.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_RECORD_PATTERN = (
    rf'((?:[^"\r\n]++|(?<![^,\n])"{_QUOTED_TEXT_PATTERN}"?+|"|\r(?!\n))*+)(?:\r?\n|\z)'
)
_FIELD_PATTERN = rf',((?:"{_QUOTED_TEXT_PATTERN}"?+)?+[^,]*+)'
_UNCLOSED_QUOTE_PATTERN = (
    rf'^(?:[^"]++|(?<![^,\n])"{_QUOTED_TEXT_PATTERN}"|(?<=[^,\n])")*+"'
)

HeaderParser = Callable[[Column], Column]


def split_fields(record: Column) -> Column:
    """Split a record into an array of fields, preserving their quotes."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_FIELD_PATTERN)
    )
    return F.when(record.contains('"'), quote_aware_fields).otherwise(
        F.split(record, ",")
    )


def unquote(field: Column) -> Column:
    """Strip a quoted field's enclosing quotes and unescape its doubled quotes."""
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    inner_text = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(is_quoted, F.replace(inner_text, F.lit('""'), F.lit('"'))).otherwise(
        field
    )


def read_file_contents(
    files_df: DataFrame,
    resolve_name: FileNameResolver,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Return each ``file`` of a batch or streaming ``binaryFile`` source, with its ``content`` if ``is_whole``.

    Large and compressed files are not opened here; their rows have a ``path`` instead.
    """
    file_name = resolve_name(F.col("_metadata.file_path")).alias("file")
    is_whole = _can_read_whole_file(whole_file_bytes)
    whole_files_df = files_df.where(is_whole).select(
        file_name, F.lit(True).alias("is_whole"), F.col("content").cast("string")
    )
    unread_files_df = files_df.where(~is_whole).select(
        file_name, F.lit(False).alias("is_whole"), "path"
    )
    return whole_files_df.unionByName(unread_files_df, allowMissingColumns=True)


def read_file_blocks(
    spark: SparkSession,
    source: str | list[str],
    resolve_name: FileNameResolver,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read the files that :func:`read_file_contents` skips, as blocks of lines. Other files are not opened."""
    lines_df = spark.read.text(source, lineSep="\n", recursiveFileLookup=True)
    return _group_lines_into_blocks(
        lines_df.where(~_can_read_whole_file(whole_file_bytes)), resolve_name
    )


def split_records(
    contents_df: DataFrame, blocks_df: DataFrame | None, parse_header: HeaderParser
) -> DataFrame:
    """Split the output of :func:`read_file_contents` and, optionally, :func:`read_file_blocks` into records.

    Returns ``file``, ``header``, ``record_no`` and ``record``. Record 0 is the header line, and ``header`` is the
    result of applying ``parse_header`` to it once per file. Byte order marks and empty lines are skipped, so a file
    containing nothing else produces no rows.
    """
    records_df = _parse_whole_files(contents_df.where("is_whole"), parse_header)
    return (
        records_df
        if blocks_df is None
        else records_df.unionByName(_parse_blocks(blocks_df, parse_header))
    )


def _can_read_whole_file(whole_file_bytes: int) -> Column:
    return (F.col("_metadata.file_size") <= whole_file_bytes) & ~F.col(
        "_metadata.file_name"
    ).rlike(_COMPRESSED_SUFFIX_PATTERN)


def _extract_records(text: Column) -> Column:
    return F.array_remove(F.regexp_extract_all(text, F.lit(_RECORD_PATTERN)), "")


def _parse_whole_files(files_df: DataFrame, parse_header: HeaderParser) -> DataFrame:
    content = F.col("content")
    content = F.when(
        content.startswith("\ufeff"), F.substr(content, F.lit(2))
    ).otherwise(content)
    # posexplode_outer stops the optimizer from inferring a filter that would split every file a second time.
    return (
        files_df.select("file", _extract_records(content).alias("records"))
        .withColumn("header", parse_header(F.get("records", 0)))
        .select(
            "file", "header", F.posexplode_outer("records").alias("record_no", "record")
        )
        .where(F.col("record").isNotNull())
        .withColumn("record_no", F.col("record_no").cast("long"))
    )


def _concat_in_order(order_col: str, text: Column, separator: str = "") -> Column:
    """Return an aggregate expression that concatenates ``text`` values sorted by ``order_col``."""
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(order_col, text.alias("text"))))["text"],
        separator,
    )


def _group_lines_into_blocks(
    lines_df: DataFrame, resolve_name: FileNameResolver
) -> DataFrame:
    """Group the lines of each file split into numbered blocks of ``text``.

    The text reader strips line feeds, so a trailing newline can only be detected from the file size. Compressed
    files, which are never read whole, are assumed to end with one.
    """
    indexed_df = lines_df.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("_metadata.file_size").alias("size"),
        F.monotonically_increasing_id().alias("serial"),
        "value",
    )
    block_id = F.struct(
        "split", F.expr(f"serial DIV {_LINES_PER_BLOCK}").alias("part")
    ).alias("block")
    block_text = _concat_in_order("serial", F.col("value"), "\n").alias("text")
    blocks_df = checkpoint(
        indexed_df.groupBy("file", "size", block_id)
        .agg(block_text)
        .withColumn("file", resolve_name(F.col("file")))
    )
    unterminated_df = (
        blocks_df.where(~F.col("file").rlike(_COMPRESSED_SUFFIX_PATTERN))
        .groupBy("file", "size")
        .agg(
            F.max("block").alias("block"),
            (F.sum(F.octet_length("text") + 1) - 1).alias("without_last_feed"),
        )
        .where(
            (F.col("size") - F.col("without_last_feed")).isin(0, _BYTE_ORDER_MARK_BYTES)
        )
        .select("file", "block", F.lit("").alias("end"))
    )
    joined_df = blocks_df.join(
        broadcast_if_small(unterminated_df), ["file", "block"], "left"
    )
    return joined_df.select(
        "file", "block", F.concat("text", F.coalesce("end", F.lit("\n"))).alias("text")
    )


def _prepend_opening_quote(text: Column) -> Column:
    """Prepend a quote so that text starting inside a quoted field can be parsed on its own."""
    return F.concat(F.lit('"'), text)


def _compute_quote_states(blocks_df: DataFrame) -> DataFrame:
    """Compute whether each block starts ``inside`` a quoted field (1) or not (0).

    The state depends on all preceding blocks. However, each block either preserves it, toggles it or resets it to a
    fixed value, so it can be derived from two running aggregates: the toggle count and the state after the last reset.
    """
    text, flips, from_outside, from_inside = map(
        F.col, ("text", "flips", "from_outside", "from_inside")
    )
    end_states_df = blocks_df.withColumns(
        {
            "from_outside": text.rlike(_UNCLOSED_QUOTE_PATTERN),
            "from_inside": _prepend_opening_quote(text).rlike(_UNCLOSED_QUOTE_PATTERN),
        }
    )
    return (
        OrderedGroups.of(checkpoint(end_states_df.drop("text")), ["file"], ["block"])
        .scan(flips=count_before(from_outside & ~from_inside))
        .scan(
            settled=last_before(
                F.when(from_outside == from_inside, from_outside.cast("long") - flips)
            )
        )
        .select(
            "file",
            "block",
            F.pmod(F.coalesce("settled", F.lit(0)) + flips, 2)
            .cast("int")
            .alias("inside"),
        )
    )


def _split_blocks(blocks_df: DataFrame, block_metadata_df: DataFrame) -> DataFrame:
    """Inner join the blocks to their metadata and split each block's text into a ``records`` array."""
    text = F.when(
        F.col("inside") == 1, _prepend_opening_quote(F.col("text"))
    ).otherwise(F.col("text"))
    return blocks_df.join(
        broadcast_if_small(block_metadata_df), ["file", "block"]
    ).withColumn("records", _extract_records(text))


def _get_block_boundaries(blocks_df: DataFrame) -> DataFrame:
    """Return each block's record count (``size``), first and last record (``ends``) and first record number."""
    records, size, inside = map(F.col, ("records", "size", "inside"))
    first_record = F.substr(F.get(records, 0), inside + 1)
    last_record = F.try_element_at(records, F.lit(-1))
    boundaries_df = _split_blocks(blocks_df, _compute_quote_states(blocks_df)).select(
        "file",
        "block",
        inside,
        F.size(records).alias("size"),
        F.array(first_record, last_record).alias("ends"),
    )
    return (
        OrderedGroups.of(checkpoint(boundaries_df), ["file"], ["block"])
        .scan(started=sum_before(size - inside))
        .select(*boundaries_df.columns, (F.col("started") - inside).alias("first_no"))
    )


def _parse_blocks(blocks_df: DataFrame, parse_header: HeaderParser) -> DataFrame:
    """Parse each block independently. Its first and last records may be partial and are reassembled separately."""
    size, first_no = F.col("size"), F.col("first_no")
    boundaries_df = _get_block_boundaries(blocks_df)
    boundary_records_df = checkpoint(
        boundaries_df.select(
            "file",
            "block",
            size,
            first_no,
            F.posexplode("ends").alias("end", "fragment"),
        )
        .where(F.col("end") < size)
        .groupBy("file", (first_no + F.col("end") * (size - 1)).alias("record_no"))
        .agg(_concat_in_order("block", F.col("fragment")).alias("record"))
    )
    headers_df = boundary_records_df.where(F.col("record_no") == 0).select(
        "file", parse_header(F.col("record")).alias("header")
    )
    interior_records_df = (
        _split_blocks(
            blocks_df,
            boundaries_df.drop("ends").where(size > 2).join(headers_df, "file"),
        )
        .select(
            "file",
            "header",
            first_no,
            F.posexplode(F.slice("records", 2, size - 2)).alias("place", "record"),
        )
        .select(
            "file",
            "header",
            (first_no + F.col("place") + 1).alias("record_no"),
            "record",
        )
    )
    return interior_records_df.unionByName(boundary_records_df.join(headers_df, "file"))
