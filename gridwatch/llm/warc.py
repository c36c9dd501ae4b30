"""Web archives: write pages as WARC records, and read the true records of any archive in parallel.

An archive has no index, and the mark that starts a record may also stand inside a payload.  The reader cuts the files at
every mark, wherever Spark splits them.  Each piece that begins with a header names the place where the next record must
start, and only records that a chain of such links reaches from the start of their file are real.

Most of a chain runs inside one split of a file.  There it is followed at once, from every piece, to the first place
beyond the split.  The few places where splits are entered are then chained by pointer jumping: each step doubles the
distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridwatch.llm.texts import read_corpus
from gridwatch.plans.poll import new_work_folder
from gridwatch.session import materialize

#: The line that starts a record.
MARK = "WARC/1.1\r\n"
LINE = "\r\n"
#: Equal payloads of at least this many bytes are stored once.
LEAST_SHARED_BYTES = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_pages(pages: DataFrame, folder: str) -> None:
    """Write pages (page_id, url, html) as WARC files into ``folder``, which must not exist.

    Each page is the answer to a web request, with the html in UTF-8 as payload; null html is an empty payload.  Of pages
    with equal payloads of at least ``LEAST_SHARED_BYTES`` bytes, the one with the largest id is written whole; the others
    are ``revisit`` records, which name it and hold only the answer's header.  Page ids must be different and not null.
    White space in an url is written as %20; a null url is left out.
    """
    payload = F.coalesce("html", F.lit(""))
    size, digest = F.octet_length(payload), F.sha1(payload.cast("binary"))
    long_enough = pages.select("page_id", size.alias("_size"), digest.alias("_digest")).where(F.col("_size") >= LEAST_SHARED_BYTES)
    groups = long_enough.groupBy("_digest").agg(F.max("page_id").alias("_refers_to"), F.count("*").alias("_pages"))
    shared = groups.where("_pages > 1").select("_digest", "_refers_to")
    revisits = long_enough.join(shared, "_digest").where("page_id != _refers_to").select("page_id", "_refers_to")
    revisits = materialize(revisits, "revisits")  # with its size known, a short list does not make Spark shuffle the pages

    answer = F.concat(
        F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "),
        size.cast("string"),
        F.lit(LINE + LINE),
    )
    revisit = F.col("_refers_to").isNotNull()
    urn = lambda page_id: F.concat(F.lit("<urn:page:"), F.col(page_id).cast("string"), F.lit(">"))
    fields = {
        "WARC-Type": F.when(revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": urn("page_id"),
        "WARC-Date": F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        "WARC-Target-URI": F.regexp_replace("url", r"[\x00-\x20\x7F]+", "%20"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), digest),
        "WARC-Refers-To": urn("_refers_to"),
        "WARC-Profile": F.when(revisit, REVISIT_PROFILE),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": (F.octet_length(answer) + F.when(revisit, 0).otherwise(size)).cast("string"),
    }
    # Fields without a value are left out.
    header = F.concat_ws(LINE, *(F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()))
    stored = F.when(revisit, "").otherwise(payload)
    record = F.concat(F.lit(MARK), header, F.lit(LINE + LINE), answer, stored, F.lit(LINE))  # the writer ends the line
    pages.join(revisits, "page_id", "left").select(record.alias("value")).write.text(folder, lineSep=LINE)


def field(name: str, header: str = "header") -> Column:
    """The value of a header's field; null if it has none."""
    return F.nullif(F.regexp_extract(header, f"(?i)(?:^|\r\n){name}:[ \t]*([^\r\n]*)", 1), F.lit(""))


def _with_places(pieces: DataFrame) -> DataFrame:
    """Add ``place``, the byte of its split at which a piece starts, to pieces of files (file, split, size, ...).

    Spark reads the pieces of a split one after another in one task, so places are running sums.
    """

    def run(batches):
        import pyarrow as pa

        split, place = None, 0
        for batch in batches:
            places = []
            for *now, size in zip(*(batch.column(name).to_pylist() for name in ("file", "split", "size")), strict=True):
                if now != split:
                    split, place = now, 0
                places.append(place)
                place += size + len(MARK)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places, pa.int64())], [*batch.schema.names, "place"])

    return pieces.mapInArrow(run, pieces.withColumn("place", F.lit(0).cast("bigint")).schema)


def _links(pieces: DataFrame) -> DataFrame:
    """Where each piece (file, split, size, piece) starts in its file, ``at``, and where it says that the next record
    starts, ``to`` (null without a header).  Places are those behind a mark."""
    header = F.substring_index("piece", LINE + LINE, 1)
    length = F.expr("try_cast(_length as bigint)") + F.octet_length("_header") + 2 * len(LINE + LINE) + len(MARK)
    sizes = pieces.withColumn("_header", header).withColumn("_length", field("Content-Length", "_header"))
    sizes = sizes.select("file", "split", "size", F.when(F.octet_length("_header") < F.col("size"), length).alias("_length"))
    placed = materialize(_with_places(sizes), "places")
    splits = placed.groupBy("file", "split").agg(F.sum(F.col("size") + len(MARK)).alias("_size"))
    before = F.sum("_size").over(Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1))
    starts = splits.select("file", "split", F.coalesce(before, F.lit(0)).alias("start"), (F.col("_size")).alias("_bytes"))
    at = F.col("start") + F.col("place")
    return placed.join(starts, ["file", "split"]).select(
        "file", "split", "place", "size", at.alias("at"), (at + F.col("_length")).alias("to"), (F.col("start") + F.col("_bytes")).alias("end")
    )


def _leaving(links: DataFrame) -> DataFrame:
    """Follow the links within each split: file, at, to, where ``to`` is beyond the split, or null if the chain ends."""

    def run(pieces):
        end, leaves = pieces["end"].iloc[0], {}
        for at, to in sorted(zip(pieces["at"].tolist(), pieces["to"].tolist(), strict=True), reverse=True):
            leaves[at] = to if to >= end else leaves.get(to)
        return pieces[["file", "at"]].assign(to=pieces["at"].map(leaves).astype("Int64"))

    known = links.select("file", "split", "at", F.coalesce("to", F.lit(-1)).alias("to"), "end")
    return known.groupBy("file", "split").applyInPandas(run, "file string, at bigint, to bigint")


def _entered(leaving: DataFrame) -> DataFrame:
    """The places (file, at) at which chains from the start of their file enter a split, by pointer jumping."""
    first = F.col("at") == len(MARK)
    leaving = materialize(leaving, "leaving")
    targets = leaving.select("file", F.col("to").alias("at")).distinct()
    nodes = leaving.join(targets, ["file", "at"], "left_semi").union(leaving.where(first)).distinct()
    nodes = materialize(nodes, "entries")
    reached, jumps, before = nodes.where(first).select("file", "at"), nodes, 0
    while (now := reached.count()) > before:
        before = now
        onward = jumps.join(reached, ["file", "at"]).select("file", F.col("to").alias("at"))
        reached = materialize(reached.union(onward.join(nodes, ["file", "at"], "left_semi")).distinct(), "reached")
        further = jumps.select("file", F.col("at").alias("to"), F.col("to").alias("_to"))
        jumps = materialize(jumps.join(further, ["file", "to"]).select("file", "at", F.col("_to").alias("to")), "jumps")
    return reached


def _exceptions(links: DataFrame) -> DataFrame:
    """The pieces that are not one whole record: file, split, place, record.

    ``record`` is the start of the record that a piece belongs to, or null if it belongs to none.
    """

    def run(pieces):
        links = dict(zip(pieces["at"].tolist(), pieces["to"].tolist(), strict=True))
        real, at = set(), next(iter(pieces["at"][pieces["entered"]].tolist()), None)
        while at in links and links[at] > 0:
            real.add(at)
            at = links[at]
        return pieces.assign(real=pieces["at"].isin(real)).drop(columns="entered")

    entered = _entered(_leaving(links)).withColumn("entered", F.lit(True))
    marked = links.join(entered, ["file", "at"], "left").select(
        "file", "split", "place", "size", "at", F.coalesce("to", F.lit(-1)).alias("to"), F.coalesce("entered", F.lit(False)).alias("entered")
    )
    schema = "file string, split bigint, place bigint, size bigint, at bigint, to bigint, real boolean"
    checked = marked.groupBy("file", "split").applyInPandas(run, schema)
    last = F.last(F.when(F.col("real"), F.struct("at", "to")), ignorenulls=True).over(Window.partitionBy("file").orderBy("at"))
    whole = F.col("real") & (F.col("at") + F.col("size") + len(MARK) == F.col("to"))
    return checked.withColumn("_last", last).where(~whole).select(
        "file", "split", "place", F.when(F.col("at") < F.col("_last.to"), F.col("_last.at")).alias("record")
    )


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all WARC files in ``folder``: file, header (its lines) and block (binary).

    Where a chain of records breaks, the rest of that file is left out; a file that does not start with a record has none.
    A block cut off by the end of its file comes short.  Compressed files (.gz) are read by one task each.
    """
    pieces = spark.read.text(folder, lineSep=MARK).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.octet_length("value").cast("bigint").alias("size"),
        F.col("value").alias("piece"),
    )
    exceptions = materialize(_exceptions(materialize(_links(pieces), "links")), "exceptions")
    in_front = (F.col("split") == 0) & (F.col("place") == 0)  # what stands before a file's first mark
    exceptions = exceptions.where(~in_front)  # so there are none in most archives
    placed = _with_places(pieces).where(~in_front)
    keys = ["file", "split", "place"]
    whole = placed.join(exceptions, keys, "left_anti").select("file", "piece")
    parts = placed.join(exceptions.where("record is not null"), keys).groupBy("file", "record")
    ordered = F.array_sort(F.collect_list(F.struct("split", "place", "piece")))
    joined = parts.agg(F.array_join(F.transform(ordered, lambda part: part["piece"]), MARK).alias("piece"))
    records = whole.union(joined.select("file", "piece")).withColumn("header", F.substring_index("piece", LINE + LINE, 1))
    start = F.octet_length("header") + len(LINE + LINE) + 1
    block = F.substring(F.col("piece").cast("binary"), start, field("Content-Length").cast("int"))
    return records.select("file", "header", block.alias("block"))


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The pages in an archive that ``write_pages`` wrote: page_id, payload (binary; null for a revisit), payload_bytes,
    payload_digest (SHA-1 in hexadecimal), record_type, refers_to (the page a revisit names)."""
    answer = F.substring_index(F.col("block").cast("string"), LINE + LINE, 1)
    records = read_records(spark, folder).withColumn("answer", answer)
    payload = F.expr(f"substring(block, octet_length(answer) + {len(LINE + LINE) + 1})")
    whole = field("WARC-Type") == "response"
    page = lambda name: F.regexp_extract(field(name), r"^<urn:page:(-?\d+)>$", 1).cast("bigint")
    return records.select(
        page("WARC-Record-ID").alias("page_id"),
        F.when(whole, payload).alias("payload"),
        field("WARC-Type").alias("record_type"),
        page("WARC-Refers-To").alias("refers_to"),
        field("Content-Length", "answer").cast("bigint").alias("_length"),
        F.substring_index(field("WARC-Payload-Digest"), ":", -1).alias("_digest"),
    ).select(
        "page_id",
        "payload",
        F.coalesce(F.octet_length("payload").cast("bigint"), "_length").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as a web archive, read it back and describe each page's record."""
    archive = new_work_folder(spark, "warc")
    write_pages(read_corpus(spark, folder, "pages"), archive)
    return read_pages(spark, archive).drop("payload")
