"""From a raw loan feed to the classified feed, dimensions and loan fact."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.operators.cleaning import clean_feed
from starload.operators.dimensions import (Dimension, build_dimensions, member_spellings, members_of, named_dimensions,
                                           numbered_members, spelling_lookup)
from starload.operators.validation import classify
from starload.schema import FEED_ORDER, MISSING_LABEL, PLACE
from starload.session import cut_into_parts, cut_lineage, ensure_checkpoint_dir, separate_methods

# Each text dimension: table name, key column, natural key.
TEXT_DIMENSIONS = {
    "dim_alumno": ("id_alumno", ["alumno"]),
    "dim_carrera": ("id_carrera", ["carrera"]),
    "dim_libro": ("id_libro", ["libro", "categoria"]),
    "dim_sede": ("id_sede", ["sede"]),
}


@dataclass
class LoanStar:
    """Lazy star schema over one feed, taken as one run in feed order.

    Nothing is computed until a DataFrame is used; each attribute is a plan
    that Catalyst optimizes together with the query that reads it.
    """

    feed: DataFrame
    missing_label: str = MISSING_LABEL
    order: list[str] = field(default_factory=lambda: list(FEED_ORDER))
    within: list[str] = field(default_factory=list)
    seen: DataFrame | None = None

    @cached_property
    def clean(self) -> DataFrame:
        return clean_feed(self.feed, self.missing_label)

    @cached_property
    def classified(self) -> DataFrame:
        return classify(self.clean, self.order, self.within, self.seen)

    @cached_property
    def valid(self) -> DataFrame:
        return self.classified.where(F.col("valido"))

    @cached_property
    def rejects(self) -> DataFrame:
        return self.classified.where(~F.col("valido"))

    @cached_property
    def dimensions(self) -> dict[str, Dimension]:
        return build_dimensions(self.valid, TEXT_DIMENSIONS, "fecha_prestamo", [PLACE])

    def materialize_clean(self) -> "LoanStar":
        """Write the cleaned feed once, unless it is already given, and read it back."""
        if "clean" not in self.__dict__:
            with separate_methods(self.feed.sparkSession):
                self.__dict__["clean"] = cut_lineage(clean_feed(self.feed, self.missing_label))
        return self

    def materialize(self, dimensions: bool = True) -> "LoanStar":
        """Checkpoint the classified feed (and the dimensions) to cut lineage.

        Every later query of this star then reads the classified rows and the
        small dimension tables from the checkpoint folder instead of cleaning
        and classifying the feed again for each branch of its plan.  The cleaned feed is written
        before, because classifying reads it three times.
        """
        self.materialize_clean()
        classified = self.classified
        with separate_methods(self.feed.sparkSession):
            self.__dict__["classified"] = cut_lineage(classified)
        for k in ("valid", "rejects", "dimensions", "fact"):
            self.__dict__.pop(k, None)
        if dimensions:
            self.materialize_dimensions()
        return self

    def materialize_dimensions(self) -> "LoanStar":
        """Write the members and spelling lookups of all dimensions once and read them back.

        The members are computed once for all dimensions.  Each dimension is then read from its own
        files, so that loans need no shuffle to join the small ones.
        """
        names = [*TEXT_DIMENSIONS, "dim_fecha"]
        members = cut_lineage(members_of(member_spellings(self.valid, TEXT_DIMENSIONS, "fecha_prestamo", [PLACE])))
        numbered = cut_lineage(numbered_members(members, [PLACE]))
        tables = cut_into_parts(numbered.drop("_spellings"), "dim", names)
        lookups = cut_into_parts(spelling_lookup(numbered), "dim", names)
        self.__dict__["dimensions"] = named_dimensions(tables, lookups, TEXT_DIMENSIONS, "fecha_prestamo")
        self.__dict__.pop("fact", None)
        return self

    def complete(self) -> "LoanStar":
        """Write the dimensions and the fact once, if not yet written, and read them back."""
        if "fact" not in self.__dict__:
            self.materialize_dimensions()
            self.__dict__["fact"] = cut_lineage(self.fact)
        return self

    def dim(self, name: str) -> DataFrame:
        return self.dimensions[name].table

    @cached_property
    def fact(self) -> DataFrame:
        return build_fact(self.valid, self.dimensions)


def build_fact(valid: DataFrame, dims: dict[str, Dimension], also: tuple[str, ...] = ()) -> DataFrame:
    """Each valid loan with its five member keys, storage-typed measures and the columns ``also``.

    Text members are found through the spelling lookups with plain string
    equality; loan dates through the date dimension.  Students, the only members
    that may need a shuffle of all loans, come last, when the other texts are keys.
    """
    dates = dims["dim_fecha"].lookup.withColumnRenamed("fecha", "fecha_prestamo")
    out = valid.join(dates, "fecha_prestamo", "left")
    for name in ["dim_carrera", "dim_libro", "dim_sede", "dim_alumno"]:
        d = dims[name]
        out = out.join(d.lookup, d.keys, "left")
    return out.select(
        "id_prestamo", "id_fecha", "id_alumno", "id_carrera", "id_libro", "id_sede",
        F.col("m_dias").alias("dias_prestamo"), F.col("m_multa").alias("multa_diaria"),
        F.col("m_total").alias("total_multa"), *also)


# Materialized stars of this application, by feed snapshot (see shared_star).
_SHARED: dict[tuple, LoanStar] = {}


def feed_snapshot(feed: DataFrame) -> tuple:
    """Identity of the files behind ``feed``: path, length and modification time of each.

    Only file metadata is read, on the driver; a file that is rewritten or
    added gives a different snapshot.
    """
    spark = feed.sparkSession
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    files = []
    for name in sorted(feed.inputFiles()):
        path = jvm.org.apache.hadoop.fs.Path(name)
        status = path.getFileSystem(conf).getFileStatus(path)
        files.append((name, status.getLen(), status.getModificationTime()))
    return tuple(files)


def shared_star(feed: DataFrame, dimensions: bool = True) -> LoanStar:
    """The materialized star of ``feed``, built once per application and feed snapshot.

    A warehouse is loaded once and then queried many times; likewise every
    query of the same unchanged feed files in one application reads the
    classified feed, dimensions and fact that the first query wrote under the
    checkpoint folder, instead of cleaning, classifying and numbering the
    feed again.  A feed that is not a plain scan of files, or whose files
    changed, gets its own star.
    """
    spark = feed.sparkSession
    try:
        snapshot = feed_snapshot(feed)
    except Exception:
        snapshot = ()
    if not snapshot:
        return LoanStar(feed).materialize(dimensions)
    key = (spark.sparkContext.applicationId, ensure_checkpoint_dir(spark),
           feed.semanticHash(), snapshot)
    star = _SHARED.get(key)
    if star is None:
        star = LoanStar(feed).materialize(dimensions=False)
        _SHARED[key] = star
    return star.complete() if dimensions else star
