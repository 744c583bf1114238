"""The concept-map CSV: provenance comment lines, a 12-column header, quoted data lines.

The file arrives as one row per line (``line_no``, ``line``). A quoted field may hold line breaks, so
whether a line starts a record depends on all quotes before it. Each line either keeps, switches or
fixes that state; running sums over blocks of lines combine their effects, and one value a block
passes through the driver. Records are then parsed by any number of tasks. The last record per
(source_system, source_code) wins.
"""

from __future__ import annotations

import csv
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinspark.operators.keys import dense_number

FIELDNAMES = [
    "source_system",
    "source_code",
    "source_display",
    "source_concept_id",
    "target_concept_id",
    "target_concept_name",
    "target_domain_id",
    "target_vocabulary_id",
    "target_standard_concept",
    "resolution",
    "resolved_at",
    "resolver",
]
_ID_FIELDS = ("source_concept_id", "target_concept_id")
_CSV_OPTS = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "multiLine": "true"}

# Lines whose quotes are summed up in one task.
BLOCK = 1 << 16

# The rest of a quoted field up to its closing quote or the line's end; whole fields and their commas;
# a last field that is still open. Possessive, so that long lines need no stack.
_QUOTED = '[^"]*+(?:""[^"]*+)*+'
_OPEN_END = f'(?:"{_QUOTED}"[^,]*+,|(?!")[^,]*+,)*+"{_QUOTED}$'
_OPENS = f"^{_OPEN_END}"
_STAYS_OPEN = f'^{_QUOTED}(?:$|"[^,]*+,{_OPEN_END})'


def _records(lines: DataFrame) -> DataFrame:
    """(line_no, text, comment): comment lines and whole CSV records, without blank lines between them.

    A record has the number of its first line; its lines are joined by line feeds.
    """
    block, own = F.floor(F.col("line_no") / BLOCK), Window.partitionBy("block").orderBy("line_no")
    bare = F.col("line").startswith("#") | (F.regexp_replace("line", r"\s", "") == "")
    # Whether a quoted field is open after the line, if none (shut) or one (open) was before it.
    after_shut, after_open = ~bare & F.col("line").rlike(_OPENS), F.col("line").rlike(_STAYS_OPEN)
    c = lines.select("line_no", "line", block.alias("block"), bare.alias("bare"), after_shut.alias("after_shut"), after_open.alias("after_open"))
    c = c.withColumn("switches", F.sum((F.col("after_shut") & ~F.col("after_open")).cast("int")).over(own))
    fixed = F.when(F.col("after_shut") == F.col("after_open"), F.col("after_shut").cast("int") - F.col("switches"))
    c = c.withColumn("fixed", F.last(fixed, ignorenulls=True).over(own))

    ends = c.groupBy("block").agg(F.max_by(F.struct("fixed", "switches"), "line_no").alias("e")).orderBy("block").collect()
    states = accumulate(ends, lambda state, r: (r["e"]["switches"] + (state if r["e"]["fixed"] is None else r["e"]["fixed"])) % 2, initial=0)
    open_blocks = [r["block"] for r, state in zip(ends, states, strict=False) if state]
    entered_open = F.col("block").isin(open_blocks).cast("int") if open_blocks else F.lit(0)
    after = F.pmod(F.col("switches") + F.coalesce("fixed", entered_open), F.lit(2))
    starts = ~F.col("bare") & (F.lag(after).over(own).isNull() & (entered_open == 0) | (F.lag(after).over(own) == 0))
    c = c.withColumn("inside", F.coalesce(F.lag(after).over(own), entered_open) == 1).withColumn("after", after)
    c = c.withColumn("first", F.last(F.when(starts, F.col("line_no")), ignorenulls=True).over(own))
    if open_blocks:
        # The record that is open at a block's begin started in an earlier one.
        last = {r["block"]: r["first"] for r in c.groupBy("block").agg(F.max("first").alias("first")).orderBy("block").collect()}
        begun = dict(zip(last, accumulate(last.values(), lambda before, own: own or before, initial=0), strict=False))
        carried = F.coalesce(*(F.when(F.col("block") == b, F.lit(begun[b]).cast("long")) for b in open_blocks))
        c = c.withColumn("first", F.when(F.col("inside") & F.col("first").isNull(), carried).otherwise(F.col("first")))

    single = c.where(~F.col("inside") & (F.col("after") == 0) & F.col("line").rlike(r"\S")).select("line_no", F.col("line").alias("text"), F.col("bare").alias("comment"))
    parts = c.where(F.col("inside") | (F.col("after") == 1)).groupBy(F.col("first").alias("line_no")).agg(F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("parts"))
    return single.unionByName(parts.select("line_no", F.array_join("parts.line", "\n").alias("text"), F.lit(False).alias("comment")))


def scan_concept_map(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(line_no, line) rows -> (map rows with line_no, provenance(key, value, line_no)).

    The header is the first non-blank, non-comment line; its names tell which column is which, and
    a missing one is blank. Comment lines before it of the form '# key: value' are provenance. Ids
    are integers with blank as 0; other blank text is NULL. ``line_no`` is a record's first line.
    """
    records = _records(lines)
    header = records.where(~F.col("comment")).orderBy("line_no").select("line_no", "text").first()
    names = [n.strip() for n in next(csv.reader([header["text"]]))] if header else []
    # By position first: a name could occur twice, then the last one counts.
    schema = ", ".join(f"c{i} string" for i in range(max(1, len(names))))
    place = {name: f"r.c{i}" for i, name in enumerate(names)}
    data = records.where(~F.col("comment") & (F.col("line_no") > (header["line_no"] if header else 0)))
    text = F.regexp_replace("text", "\r$", "")
    parsed = data.select("line_no", F.from_csv(text, schema, _CSV_OPTS).alias("r"))
    parsed = parsed.select("line_no", *(F.col(place[n]).alias(n) if n in place else F.lit(None).cast("string").alias(n) for n in FIELDNAMES))
    cols = []
    for name in FIELDNAMES:
        if name in _ID_FIELDS:
            trimmed = F.trim(F.col(name))
            cols.append(F.when(F.coalesce(trimmed, F.lit("")) == "", F.lit(0)).otherwise(trimmed.try_cast("long")).alias(name))
        else:
            cols.append(F.nullif(F.col(name), F.lit("")).alias(name))
    rows = parsed.select("line_no", *cols)
    key = [F.coalesce(F.col("source_system"), F.lit("")), F.coalesce(F.col("source_code"), F.lit(""))]
    latest = Window.partitionBy(*key).orderBy(F.col("line_no").desc())
    rows = rows.withColumn("_rn", F.row_number().over(latest)).where("_rn = 1").drop("_rn")
    prov_lines = records.where("comment").withColumnRenamed("text", "line")
    if header:
        prov_lines = prov_lines.where(F.col("line_no") < header["line_no"])
    body = F.regexp_replace("line", r"^[# ]+", "")
    prov = prov_lines.where(body.contains(":")).select(
        F.trim(F.substring_index(body, ":", 1)).alias("key"),
        F.trim(F.expr("substring(regexp_replace(line, '^[# ]+', ''), instr(regexp_replace(line, '^[# ]+', ''), ':') + 1)")).alias("value"),
        "line_no",
    )
    return rows, prov


def read_concept_map_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a concept-map CSV file into (line_no, line) rows, numbered from 1 in file order."""
    split = F.col("_metadata")
    lines = spark.read.text(path, lineSep="\n").select(split["file_path"].alias("file"), split["file_block_start"].alias("begin"), F.monotonically_increasing_id().alias("nth"), F.col("value").alias("line"))
    return dense_number(lines, ["file", "begin", "nth"], "line_no").select("line_no", "line")


def _csv_field(c) -> F.Column:
    """One CSV field: quoted when it holds a comma, quote or line break, or starts like a comment; quotes doubled."""
    text = c.cast("string")
    needs = text.rlike('[,"\r\n]|^#')
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(needs, quoted).otherwise(text), F.lit(""))


def write_concept_map(spark: SparkSession, rows: DataFrame, provenance: DataFrame, path: str) -> DataFrame:
    """Write provenance lines, the header and the rows sorted by (system, code) as one CSV file.

    Rows are sorted and rendered by Spark; the file is written by a single task because a CSV
    file with a header is one ordered byte stream. Returns the data lines read back as
    (row_no, source_system, source_code).
    """
    empty = F.lit(None).cast("string")
    prov_text = provenance.select(
        F.lit(0).alias("part"), F.col("line_no").cast("long").alias("ord"), empty.alias("sys"), empty.alias("code"),
        F.concat(F.lit("# "), "key", F.lit(": "), "value").alias("text"),
    )
    header = spark.range(1).select(
        F.lit(1).alias("part"), F.lit(0).cast("long").alias("ord"), empty.alias("sys"), empty.alias("code"),
        F.lit(",".join(FIELDNAMES)).alias("text"),
    )
    data = rows.select(
        F.lit(2).alias("part"),
        F.lit(0).cast("long").alias("ord"),
        F.col("source_system").alias("sys"),
        F.col("source_code").alias("code"),
        F.concat_ws(",", *[_csv_field(F.col(c)) for c in FIELDNAMES]).alias("text"),
    )
    ordered = prov_text.unionByName(header).unionByName(data).orderBy(
        "part", "ord", F.col("sys").asc_nulls_first(), F.col("code").asc_nulls_first()
    )
    ordered.select("text").coalesce(1).write.mode("overwrite").text(path)
    back = scan_concept_map(read_concept_map_file(spark, path))[0]
    numbered = dense_number(back, order=["line_no"], out="row_no")
    return numbered.select("row_no", "source_system", "source_code")
