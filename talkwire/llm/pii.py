"""Replace personal data and secrets by invented stand-ins of the same type and format.

Each entity has a canonical key (digits of a number, lower-case address, single name word), and its
stand-in is drawn from a keyed hash of that key. So one entity gets one stand-in wherever and however it
is written. Stand-ins keep separators, case, length and check digits; those of names keep gender and script.
Names are found after a title, and then wherever else the same text has them with a capital. People whom a
text never gives a title are not found.

Before texts are rewritten, the distinct entities of the whole table are checked against each other: a
stand-in that equals a real entity or another's stand-in is drawn again. Only the entities drawn again
travel to the tasks, as a table of bounded size or else joined to the texts that hold them.
"""

from __future__ import annotations

import hashlib
import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talkwire.llm.words import slices
from talkwire.session import work_path

MOST_DRAWS = 60
# So many entities drawn again go to every task as a table; more are joined to the texts that hold them.
MOST_SHARED = 200_000
# An invented name gets one more syllable, and an address one more letter, each time that it was drawn so often,
# so the supply grows with the entities.
DRAWS_A_SYLLABLE = 3
HEX = "0123456789abcdef"

# Titles that come before a name, with the gender they tell.
TITLES = {"Mr": "m", "Mrs": "f", "Ms": "f", "Miss": "f", "Dr": "n", "Herr": "m", "Frau": "f", "Monsieur": "m",
          "Madame": "f", "Mme": "f", "Señor": "m", "Señora": "f", "Sr": "m", "Sra": "f", "господин": "m", "госпожа": "f"}
# Syllables of invented names and the endings that show gender, by script.
SYLLABLES = {"latin": ("bel cor dan fer gal hol jun kel lor mar nev por ran sol tam vel wil zor".split(), {"m": "o", "f": "a", "n": "en"}),
             "cyrillic": ("бел вор дан гал кор лев мар нев пол рад сол там фед".split(), {"m": "ов", "f": "ова", "n": "енко"})}

# Where a kind can occur at all, and its pattern; earlier kinds win where matches overlap.
PATTERNS = {
    "email": ("@", re.compile(r"(?<![\w.+-])[\w+-][\w.+-]*@(?:[\w-]+\.)+[^\W\d_]{2,}")),
    "secret": ("", re.compile(r"(?i)\b(?:password|passwd|token|secret|api_?key)\s*[=:]\s*[\"']?([\w/+.~-]{8,})")),
    "key": ("AKIA", re.compile(r"\bAKIA([0-9A-Z]{16})\b")),
    "ip": (".", re.compile(r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)")),
    "card": ("", re.compile(r"(?<![\w+-])(?:\d[ -]?){12,18}\d(?![\w-])")),
    "phone": ("", re.compile(r"(?<![\w.+(])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\w-])")),
    "name": (" ", re.compile(r"\b(%s)\.? ((?:[^\W\d_a-zа-я][^\W\d_]+)(?: [^\W\d_a-zа-я][^\W\d_]+)?)" % "|".join(sorted(TITLES, key=len, reverse=True)))),
}
DIGIT = re.compile(r"\d")
SECRET_WORD = re.compile(r"(?i)password|passwd|token|secret|api_?key")
CAPITALISED = re.compile(r"\b[^\W\d_a-zа-я][^\W\d_]+\b")
TITLE = re.compile(r"\b(?:%s)\b" % "|".join(TITLES))


def find(text: str) -> list[tuple[int, int, str]]:
    """Places and kinds of the entities of a text, in order, without overlaps. Names come one word at a time."""
    number, found = DIGIT.search(text), []
    for kind, (hint, pattern) in PATTERNS.items():
        possible = TITLE.search(text) if kind == "name" else SECRET_WORD.search(text) if kind == "secret" else hint in text and (number or kind == "email")
        if not possible:
            continue
        for m in pattern.finditer(text):
            if kind == "name":
                gender, start, words = TITLES[m[1]], m.start(2), m[2].split(" ")
                for i, word in enumerate(words):
                    found.append((start, start + len(word), f"given-{gender}" if i < len(words) - 1 else "family-n"))
                    start += len(word) + 1
            else:
                found.append((*m.span(m.lastindex or 0), kind))
    names: dict[str, str] = {}
    for start, end, kind in found:
        if "-" in kind:
            names.setdefault(text[start:end].lower(), kind)
    if names:
        found += [(*m.span(), names[m[0].lower()]) for m in CAPITALISED.finditer(text) if m[0].lower() in names]
    rank = {kind: i for i, kind in enumerate(PATTERNS)}
    kept: list[tuple[int, int, str]] = []
    for start, end, kind in sorted(found, key=lambda x: (x[0], rank.get(x[2], 9))):
        if kept and start < kept[-1][1]:
            if rank.get(kind, 9) >= rank.get(kept[-1][2], 9):
                continue
            kept.pop()
        kept.append((start, end, kind))
    return kept


def canonical(kind: str, text: str) -> str:
    """The key that all ways to write one entity share."""
    if kind in ("card", "phone"):
        digits = "".join(filter(str.isdigit, text))
        return digits[-10:] if kind == "phone" else digits
    return text if kind in ("secret", "key", "ip") else text.lower()


def _check_digit(digits: list[int]) -> int:
    return -sum(d if i % 2 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))) % 10


def stand_in(kind: str, key: str, secret: bytes, draw: int = 0) -> str:
    """An invented canonical key of the same kind and shape."""
    seed = hashlib.blake2b(f"{kind[:6]}|{draw}|{key}".encode(), key=secret, digest_size=32).digest()
    source = int.from_bytes(b"".join(hashlib.blake2b(seed, salt=bytes([i])).digest() for i in range(1 + len(key) // 60 % 250)), "big")

    def pick(size: int) -> int:
        nonlocal source
        if source < size << 64:
            source = int.from_bytes(hashlib.blake2b(seed + source.to_bytes(40, "big")).digest(), "big")
        source, chosen = divmod(source, size)
        return chosen

    if kind == "ip":
        return ".".join(str(1 + pick(223) if i == 0 else pick(256)) for i in range(4))
    if kind == "card":
        digits = [int(key[0]), *(pick(10) for _ in key[1:-1])]
        off = int(key[-1]) - _check_digit(list(map(int, key[:-1])))
        return "".join(map(str, [*digits, (_check_digit(digits) + off) % 10]))
    if "-" in kind:
        syllables, endings = SYLLABLES["cyrillic" if re.search("[а-яё]", key) else "latin"]
        role, gender = kind.split("-")
        ending = endings[gender] if role == "given" or endings is SYLLABLES["cyrillic"][1] else ""
        return "".join(syllables[pick(len(syllables))] for _ in range((2 if role == "given" else 4) + draw // DRAWS_A_SYLLABLE)) + ending
    if kind == "secret" and set(key) <= set(HEX):
        return "".join(HEX[pick(16)] for _ in key)
    ends = key.rfind(".") if kind == "email" else len(key)
    out = [string.ascii_lowercase[pick(26)] for _ in range(draw // DRAWS_A_SYLLABLE if kind == "email" else 0)]
    for i, c in enumerate(key):
        if i >= ends or not c.isalnum():
            out.append(c)
        elif c.isdigit():
            out.append(str(2 + pick(8) if kind == "phone" and i in (0, 3) else pick(10)))
        else:
            letter = string.ascii_lowercase[pick(26)]
            out.append(letter.upper() if c.isupper() else letter)
    return "".join(out)


def written_like(kind: str, text: str, new: str) -> str:
    """The stand-in in the format of the place that it goes to."""
    if kind in ("card", "phone"):
        digits, out = list(new), []
        for c in reversed(text):
            out.append(digits.pop() if c.isdigit() and digits else c)
        return "".join(reversed(out))
    if "-" in kind:
        return new.upper() if text.isupper() and len(text) > 1 else new.capitalize()
    if kind == "email":
        more = len(new) - len(text)
        return new.upper() if text.isupper() else new[:more] + "".join(n.upper() if t.isupper() else n for t, n in zip(text, new[more:]))
    return new


def entities(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The distinct entities of each text: text_hash, kind and canonical key."""
    schema = pa.schema([("text_hash", pa.int64()), ("kind", pa.string()), ("key", pa.string())])

    def detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = {(h, kind, canonical(kind, t[a:b])) for h, t in zip(*(c.to_pylist() for c in batch.columns)) if t for a, b, kind in find(t)}
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, x)) for x in found], schema)

    texts = docs.select(F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    return texts.mapInArrow(detect, "text_hash long, kind string, key string")


def _drawn_again(docs: DataFrame, text_col: str, secret: bytes) -> DataFrame:
    """Entities whose stand-in is not the first one drawn for their kind: kind, key and new.

    Those are entities whose first stand-in equals a real entity or another's stand-in, and given names that
    some titles show with another gender than most do, or with none.
    """
    entity = "kind string, key string"

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new = [stand_in(k, x, secret, d) for k, x, d in zip(*(batch.column(c).to_pylist() for c in ("kind", "key", "draw")))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(new, pa.string())], ["kind", "key", "draw", "new"])

    spark = docs.sparkSession

    def store(table: DataFrame) -> DataFrame:
        path = work_path(spark, "entities")
        table.write.parquet(path)
        return spark.read.parquet(path)

    # A given name has the gender that most texts tell; titles that tell none count only where no others are.
    role = F.when(F.col("kind").startswith("given-"), "given").otherwise(F.col("kind"))
    told = F.struct(F.col("kind") != "given-n", "texts", "kind")
    found = store(entities(docs, text_col).groupBy("kind", "key").agg(F.count(F.lit(1)).alias("texts"))
                  .withColumn("settled", F.max(told).over(Window.partitionBy(role, "key"))["kind"]).select("kind", "key", "settled"))
    drawn = store(found.select(F.col("settled").alias("kind"), "key").distinct().withColumn("draw", F.lit(0))
                  .mapInArrow(draw, f"{entity}, draw int, new string"))
    real = drawn.select(F.col("key").alias("new")).distinct()
    for _ in range(MOST_DRAWS):
        first = Window.partitionBy("new").orderBy("draw", "kind", "key")
        clash = (
            drawn.withColumn("place", F.row_number().over(first)).join(real.withColumn("real", F.lit(True)), "new", "left")
            .where((F.col("place") > 1) | F.col("real")).select("kind", "key", (F.col("draw") + 1).alias("draw"))
        )
        again = store(clash.mapInArrow(draw, f"{entity}, draw int, new string"))
        if again.isEmpty():
            other = found.join(drawn.withColumnRenamed("kind", "settled"), ["settled", "key"])
            return other.where((F.col("draw") > 0) | (F.col("kind") != F.col("settled"))).select("kind", "key", "new")
        drawn = store(drawn.join(again, ["kind", "key"], "left_anti").unionByName(again))
    raise ValueError("some entities have too few stand-ins of their format to stay distinct")


def replace_entities(docs: DataFrame, secret: bytes, text_col: str = "text") -> DataFrame:
    """Documents with stand-ins for all entities, and ``entities``: kind, start and end in the new text.

    The same ``secret`` gives the same stand-ins, but for the few that have to be drawn again. Places are in
    code points, from 0. Null and empty texts stay and have no entities. Repeated rows change alike. An input
    column ``entities`` is replaced.
    """
    spark = docs.sparkSession
    again = _drawn_again(docs, text_col, secret)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    columns = [c for c in docs.columns if c != "entities"]
    schema = T.StructType([*docs.select(columns).schema.fields, T.StructField("entities", T.ArrayType(T.StructType([
        T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])))])
    found, table = docs.select(columns), {}
    if again.count() <= MOST_SHARED:
        table = {(r["kind"], r["key"]): r["new"] for r in again.collect()}
    else:
        own = (
            entities(docs, text_col).distinct().join(again, ["kind", "key"])
            .groupBy(F.col("text_hash").alias("_text_hash")).agg(F.collect_list(F.struct("kind", "key", "new")).alias("_again"))
        )
        found = found.withColumn("_text_hash", F.xxhash64(text_col)).join(own, "_text_hash", "left").select(*columns, "_again")
    shared = spark.sparkContext.broadcast(table)

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            texts, places = batch.column(text_col).to_pylist(), []
            more = batch.column("_again").to_pylist() if "_again" in batch.schema.names else None
            for i, text in enumerate(texts):
                redrawn = {(x["kind"], x["key"]): x["new"] for x in more[i] or ()} if more else shared.value
                out, at, size, own = [], 0, 0, []
                for start, end, k in find(text) if text else ():
                    key = canonical(k, text[start:end])
                    new = written_like(k, text[start:end], redrawn.get((k, key)) or stand_in(k, key, secret))
                    out += [text[at:start], new]
                    size += start - at
                    own.append({"kind": k, "start": size, "end": size + len(new)})
                    at, size = end, size + len(new)
                if own:
                    texts[i] = "".join([*out, text[at:]])
                places.append(own)
            new_text = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([*(new_text if c == text_col else batch.column(c) for c in columns), pa.array(places, kind)], schema.names)

    return found.mapInArrow(rewrite, schema)
