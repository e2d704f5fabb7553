"""Join the stretches of a feed that sends earlier lines again when it reconnects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.sources.sinks import materialize
from tidemark.sources.storage import new_work_dir

#: Fewer equal lines than this are taken for chance.
LEAST_RESENT = 3
#: Lines of a stretch that one task handles together.
BLOCK = 1 << 16
#: Primes and bases of the two running hashes. Products of two remainders fit a long.
HASHES = {"a": (2147483647, 1664525), "b": (2147483629, 22695477)}
#: A stretch may have up to 2 to this power lines.
POSITION_BITS = 40

STRETCH = ["source", "stretch"]


def _power(base: int, exponent: Column, prime: int) -> Column:
    """``base ** exponent % prime``, from the powers of two in the exponent."""
    squares = F.array(*[F.lit(pow(base, 1 << bit, prime)).cast("bigint") for bit in range(POSITION_BITS)])
    factors = F.transform(squares, lambda square, bit: F.when(F.getbit(exponent, bit) == 1, square).otherwise(F.lit(1).cast("bigint")))
    return F.aggregate(factors, F.lit(1).cast("bigint"), lambda product, factor: product * factor % prime)


def _running_hashes(lines: DataFrame) -> DataFrame:
    """Each line with the hashes of its stretch up to it: per hash ``weight``, ``before`` and ``upto``.

    ``upto`` is the sum of line hash times base to the power of the position, up to this line.
    Sums run within blocks of positions; one row per block carries them on.
    """
    placed = lines.select(*STRETCH, "position", F.floor(F.col("position") / BLOCK).alias("_block"), "line")
    for name, (prime, base) in HASHES.items():
        code = F.pmod(F.xxhash64(F.lit(name), F.col("line").isNull(), "line"), F.lit(prime))
        placed = placed.withColumn(f"weight_{name}", _power(base, F.col("position"), prime))
        placed = placed.withColumn(f"_term_{name}", code * F.col(f"weight_{name}") % prime)
    placed = placed.drop("line")
    blocks = placed.groupBy(*STRETCH, "_block").agg(*[(F.sum(f"_term_{n}") % p).alias(f"_sum_{n}") for n, (p, _) in HASHES.items()])
    earlier = Window.partitionBy(*STRETCH).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select(*STRETCH, "_block", *[F.coalesce(F.sum(f"_sum_{n}").over(earlier), F.lit(0)).alias(f"_carried_{n}") for n in HASHES])
    inside = Window.partitionBy(*STRETCH, "_block").orderBy("position")
    summed = placed.select("*", *[F.sum(f"_term_{n}").over(inside).alias(f"_inside_{n}") for n in HASHES]).join(carried, [*STRETCH, "_block"])
    out = [*STRETCH, "position"]
    for n, (p, _) in HASHES.items():
        upto = F.col(f"_carried_{n}") + F.col(f"_inside_{n}")
        out += [f"weight_{n}", (upto % p).alias(f"upto_{n}"), ((upto - F.col(f"_term_{n}")) % p).alias(f"before_{n}")]
    return summed.select(*out)


def resent_lines(lines: DataFrame) -> DataFrame:
    """Per stretch, how many of its first lines the stretch before ended with: ``source, stretch, received, resent``.

    ``lines`` has ``source, stretch, position, line``; positions count from 0 without gaps. ``resent``
    is the greatest number of first lines that equal as many last lines of the stretch
    before, in order and exactly; 0 if that is below ``LEAST_RESENT``. Each possible overlap is
    tested by comparing two hashes of about 31 bits each, so the work grows with the lines
    and not with how often a line repeats.
    """
    sizes = lines.groupBy(*STRETCH).agg(F.count(F.lit(1)).alias("received"))
    by_source = Window.partitionBy("source").orderBy("stretch")
    sizes = sizes.select("*", F.lead("stretch").over(by_source).alias("_next"), F.lead("received").over(by_source).alias("_next_received"))
    hashed = materialize(_running_hashes(lines), f"{new_work_dir(lines.sparkSession, 'resent_lines')}/hashes")
    totals = hashed.groupBy(*STRETCH).agg(*[F.max_by(f"upto_{n}", "position").alias(f"_all_{n}") for n in HASHES])
    overlap = F.col("received") - F.col("position")
    # The end of a stretch from each position on, under the number of the stretch that may repeat it.
    ends = hashed.join(sizes.where("_next IS NOT NULL").join(totals, STRETCH), STRETCH).where(overlap <= F.col("_next_received")).select(
        "source",
        F.col("_next").alias("stretch"),
        overlap.alias("_lines"),
        *[F.pmod(F.col(f"_all_{n}") - F.col(f"before_{n}"), F.lit(p)).alias(f"_end_{n}") for n, (p, _) in HASHES.items()],
        *[F.col(f"weight_{n}").alias(f"_shift_{n}") for n in HASHES],
    )
    starts = hashed.select(*STRETCH, (F.col("position") + 1).alias("_lines"), *[f"upto_{n}" for n in HASHES])
    same = F.lit(True)
    for n, (p, _) in HASHES.items():
        same = same & (F.col(f"upto_{n}") * F.col(f"_shift_{n}") % p == F.col(f"_end_{n}"))
    found = starts.join(ends, [*STRETCH, "_lines"]).where(same & (F.col("_lines") >= LEAST_RESENT))
    longest = found.groupBy(*STRETCH).agg(F.max("_lines").alias("_resent"))
    return sizes.join(longest, STRETCH, "left").select(*STRETCH, "received", F.coalesce("_resent", F.lit(0)).alias("resent"))


def joined_feed(lines: DataFrame, resent: DataFrame) -> DataFrame:
    """The feed without the lines sent again: ``source, position, line``, positions counting from 0 in each source."""
    before = Window.partitionBy("source").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.col("received") - F.col("resent")).over(before), F.lit(0))
    starts = resent.select(*STRETCH, "resent", start.alias("_start"))
    new = lines.join(starts, STRETCH).where(F.col("position") >= F.col("resent"))
    return new.select("source", (F.col("_start") + F.col("position") - F.col("resent")).alias("position"), "line")
