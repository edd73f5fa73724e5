"""Words that grow out of shorter ones by one letter at a time, rearranged at will."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyedjobs.functions.text import code_points, n_code_points
from keyedjobs.session import fresh_folder
from keyedjobs.storage import store


def letter_hash(letter: Column) -> Column:
    """A number of 40 bits, so that those of millions of letters can be added up."""
    return F.xxhash64(letter).bitwiseAND(F.lit((1 << 40) - 1))


def growing_steps(letters: DataFrame) -> DataFrame:
    """(below, id, word): signatures that are another one with one letter more.

    ``letters`` holds each signature once with its id and one of its words. A
    signature is found by the sum of its letters' hashes, from which a letter can
    be taken away again. So a long word gives a number for each different letter,
    not a text. Found signatures are then compared in full.
    """
    total = F.aggregate(code_points("signature"), F.lit(0).cast("bigint"), lambda sum, letter: sum + letter_hash(letter))
    summed = store(letters.select("id", "word", "signature", total.alias("total"), n_code_points("signature").alias("size")), "letter-sums")
    shorter = (
        summed.select("id", "total", "size", F.explode(F.array_distinct(code_points("signature"))).alias("letter")).where("letter <> ''")
        .select("id", "letter", (F.col("total") - letter_hash(F.col("letter"))).alias("total"), (F.col("size") - 1).alias("size"))
    )
    below = summed.select(F.col("id").alias("below"), F.col("signature").alias("rest"), "total", "size")
    found = shorter.join(below, ["total", "size"]).select("below", "rest", "id", "letter")
    without = F.expr("concat(left(signature, position(letter, signature) - 1), substring(signature, position(letter, signature) + 1))")
    return found.join(summed, "id").where(without == F.col("rest")).select("below", "id", "word")


def word_ladders(vocabulary: DataFrame) -> DataFrame:
    """(word, n_words, ladder): a longest ladder to every word that ends one of two or more words.

    ``vocabulary`` holds each distinct word once with its signature. In a ladder
    each word has the letters of the one before it and one more.

    Each round finds the signatures that end a ladder of one word more than in the
    round before. There are as many rounds as the longest ladder has words, and
    each one goes on with fewer signatures.
    """
    vocabulary = store(vocabulary.select("word", "signature"), "vocabulary")
    letters = store(
        vocabulary.groupBy("signature").agg(F.min("word").alias("word")).withColumn("id", F.monotonically_increasing_id()), "letters"
    )
    steps = store(growing_steps(letters), "growing-steps")
    spark = vocabulary.sparkSession
    folder = fresh_folder(spark, "ladders")
    schema = "id bigint, word string, path array<string>"
    # path: the words of the ladder before the last.
    grown = letters.select("id", "word", F.array().cast("array<string>").alias("path")).join(
        steps.select(F.col("below").alias("id")).distinct(), "id", "left_semi"
    )
    length = 1
    while True:
        ladders = grown.select(F.col("id").alias("below"), F.concat("path", F.array("word")).alias("path"))
        length += 1
        target = f"{folder}/length={length}"
        steps.join(ladders, "below").groupBy("id", "word").agg(F.min("path").alias("path")).write.parquet(target)
        grown = spark.read.schema(schema).parquet(target)
        if grown.isEmpty():
            break
    every = spark.read.schema(f"{schema}, length int").parquet(folder)
    longest = every.groupBy("id").agg(F.max_by("path", "length").alias("path"))
    ends = letters.select("id", "signature").join(longest, "id").select("signature", "path")
    ladder = F.concat("path", F.array("word"))
    return vocabulary.join(ends, "signature").select("word", F.size(ladder).cast("bigint").alias("n_words"), ladder.alias("ladder"))
