"""Find secrets such as access tokens and keys, with a random forest that drops false findings.

Any long run of key characters is a candidate, and so is any shorter value assigned to a word such
as password, token or key.  The forest judges it by its length, the changes
between kinds of characters, the share of it that dictionary words cover, path signs, and the
words beside it.  It is trained on labelled findings.
"""

from __future__ import annotations

import base64
import random
import re
import string
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tractwise.llm.storage import stored
from tractwise.llm.words import words_of

LEAST_LENGTH = 20
_CONTEXT = 48
_RUN = rf"[A-Za-z0-9+/_=-]{{{LEAST_LENGTH},}}"
#: A value of any characters but spaces, assigned to a word for secrets.
_ASSIGNED = (r"""(?i)(?:passw(?:or)?d|passwd|pwd|passphrase|token|secret|credential|key)s?["']?\s{0,3}(?:=>|:=|[:=])\s{0,3}"""
             r"""(?:"([^"\s]{4,})"|'([^'\s]{4,})'|([^\s"']{4,}))""")
MASK = "[secret]"

#: Common parts of names and paths; a random key holds hardly any.
DICTIONARY = """access account action address admin agent apple application array asset audio backup base batch
binary block book branch build button cache call channel check class client cloud code color column commit common
component config connection content context control core create data database date default delete design device
document download driver element email engine error event example export factory field file filter final folder
format frame function game general global group handler header history home host image import index info input
install instance interface internal item java language layer layout level library link list load local login main
manager master media member memory message method model module name network node number object option order output
package page parent password path pattern payment people personal phone picture plugin point policy port power
print process product profile project property protocol provider public query queue read record release remote
report request resource response result return role root route sample schema screen script search section secret
secure select send series server service session setting shared simple site size source space special stage
standard start state static status storage stream string style support switch system table target task template
test text theme thread time title token tool type update upload user util value version video view virtual volume
water window word work world write year your here""".split()
_WORDS = re.compile("|".join(sorted(DICTIONARY, key=len, reverse=True)))
_FOR = re.compile(r"secret|token|passw|pwd|api.?key|access.?key|private.?key|auth|bearer|credential|\bkey\b", re.I)
_AGAINST = re.compile(r"commit|sha-?\d*|md5|checksum|digest|hash|integrity|uuid|\bid\b|revision|etag|example|placeholder", re.I)


def features(candidate: str, before: str, after: str) -> list[float]:
    """What the forest sees of a candidate and the text beside it."""
    n = len(candidate)
    kinds = [0 if c.isdigit() else 1 if c.islower() else 2 if c.isupper() else 3 for c in candidate]
    changes = sum(a != b for a, b in zip(kinds, kinds[1:])) / max(1, n - 1)
    covered = sum(len(w) for w in _WORDS.findall(candidate.lower())) / n
    share = [kinds.count(k) / n for k in range(4)]
    near = before[-24:]
    return [float(n), changes, covered, len(set(candidate)) / min(n, 64), *share,
            float(all(c in string.hexdigits for c in candidate)), float(candidate.count("/")), float(candidate.count("-")),
            float(bool(re.search(r"[/\\.]$", before)) or after[:1] in (".", "/")),
            float(bool(re.search(r"[=:]\s*[\"']?$", near))), float(bool(_FOR.search(near))), float(bool(_AGAINST.search(near))),
            float(after[:1] in ('"', "'"))]


def labelled_findings(count: int = 1500, seed: int = 3) -> list[tuple[int, str, str, str]]:
    """Labelled findings to train on: (1 secret or 0 false, candidate, text before, text after).

    All of them are invented from the formats in which keys, checksums, ids, paths and long names
    appear; none is a real credential."""
    rng = random.Random(seed)
    draw = lambda letters, n: "".join(rng.choices(letters, k=n))
    hexes, letters = "0123456789abcdef", string.ascii_letters + string.digits
    keys = [lambda: draw(hexes, rng.choice((32, 40, 64))), lambda: draw(letters, rng.randint(20, 48)),
            lambda: base64.b64encode(rng.randbytes(rng.randint(16, 36))).decode(), lambda: "ghp_" + draw(letters, 36)]
    names = ["token", "api_key", "secret", "password", "auth_token", "access_key", "client_secret", "private_key"]
    joined = lambda sign: sign.join(rng.choices(DICTIONARY, k=rng.randint(4, 7)))
    false = [lambda: (draw(hexes, 40), rng.choice(("commit ", "revision ", "sha1: ", 'hash = "'))),
             lambda: (draw(hexes, 64), rng.choice(("sha256:", 'integrity = "', "checksum: ", "digest = "))),
             lambda: (str(uuid.UUID(int=rng.getrandbits(128))), rng.choice(("id = ", 'uuid: "', "request "))),
             lambda: (joined("/"), rng.choice(("see /", "path = ", "in "))), lambda: (joined("_"), rng.choice(("call ", "token = ", ""))),
             lambda: (joined("-"), rng.choice(("the ", "key: ", ""))), lambda: (joined(""), rng.choice(("the ", "password = ", ""))),
             lambda: (rng.choice("-=_*x") * rng.randint(20, 60), rng.choice(("", "token = "))),
             lambda: (draw("aeiou" * 3 + "nrtslhd", rng.randint(20, 30)), ""), lambda: (draw("0123456789", rng.randint(20, 26)), "no "),
             lambda: ("YOUR_" + joined("_").upper() + "_HERE", 'token = "')]
    rows = []
    for i in range(count):
        filler = " ".join(rng.choices(DICTIONARY, k=3)) + " "
        if i % 2:
            name = rng.choice(names)
            name = name.upper() if rng.random() < 0.3 else name
            candidate, before = rng.choice(keys)(), filler + name + rng.choice((' = "', "=", ": ", ' : "', "='"))
            candidate = candidate.upper() if name.isupper() and rng.random() < 0.5 else candidate
        else:
            candidate, before = rng.choice(false)()
            before = filler + before
        rows.append((i % 2, candidate, before, '"' if before.endswith('"') else "'" if before.endswith("'") else " "))
    return rows + _short_findings(count // 2, seed)


def _short_findings(count: int, seed: int) -> list[tuple[int, str, str, str]]:
    """Labelled short values beside a word for secrets; all are invented."""
    rng = random.Random(seed + 1)
    letters = string.ascii_letters + string.digits
    word = lambda: rng.choice(DICTIONARY)
    secret = [lambda: "".join(rng.choices(letters, k=rng.randint(8, 19))), lambda: "".join(rng.choices(letters + "!#$%&*+?@^~", k=rng.randint(7, 24))),
              lambda: "".join(rng.choices("0123456789abcdef", k=rng.choice((8, 12, 16)))),
              lambda: word().capitalize() + str(rng.randint(10, 9999)) + rng.choice("!#$%&*?@")]
    other = [word, lambda: word() + "_" + word(), lambda: word() + "." + word(), lambda: word() + "-" + word(), lambda: word().capitalize(),
             lambda: f"get_{word()}()", lambda: "${" + word().upper() + "}", lambda: f"<{word()}>", lambda: rng.choice("*x.-") * rng.randint(4, 16),
             lambda: rng.choice(("None", "null", "true", "false", "undefined", "string", "required", "changeme")), lambda: str(rng.randint(1000, 99999))]
    rows = []
    for i in range(count):
        name = rng.choice(("password", "passwd", "pwd", "token", "secret", "api_key", "key", "auth_token"))
        before = word() + " " + name + rng.choice((' = "', "=", ": ", '="', "='", '": "'))
        rows.append((i % 2, rng.choice(secret if i % 2 else other)(), before, before[-1] if before[-1] in "\"'" else " "))
    return rows


def fit(spark: SparkSession, findings: list[tuple[int, str, str, str]] | None = None) -> RandomForestClassificationModel:
    """A forest from labelled findings (by default :func:`labelled_findings`)."""
    rows = [(float(label), features(*rest)) for label, *rest in (findings or labelled_findings())]
    table = spark.createDataFrame(rows, "label double, f array<double>").coalesce(1)
    return RandomForestClassifier(numTrees=40, maxDepth=7, seed=1).fit(table.select("label", array_to_vector("f").alias("features")))


def find_secrets(documents: DataFrame, model: RandomForestClassificationModel, least: float = 0.5) -> DataFrame:
    """Secrets in the texts: ``doc_id``, ``start`` (character offset), ``secret`` and ``probability``.

    A null or empty text has none; repeated rows give repeated findings; an empty table gives
    none.  Only ``doc_id`` and ``text`` are read."""
    run = np.zeros(256, bool)
    run[[ord(c) for c in string.ascii_letters + string.digits + "+/_=-"]] = True

    assigned = re.compile(_ASSIGNED.encode())

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, _, w in words_of(batch.column(1), run):
                rows: list[list] = [[], [], [], []]
                spans = set()
                for i in np.flatnonzero(w.ends - w.starts >= LEAST_LENGTH).tolist():
                    start, end = int(w.starts[i]), int(w.ends[i])
                    text = int(np.searchsorted(w.bounds, start, "right")) - 1
                    low, high = int(w.bounds[text]), int(w.bounds[text + 1])
                    before = w.data[max(low, start - _CONTEXT):start].tobytes().decode("utf-8", "ignore")
                    after = w.data[end:min(high, end + 8)].tobytes().decode("utf-8", "ignore")
                    found = w.data[start:end].tobytes().decode()
                    if before.endswith("=") or "=" not in found[:-2]:
                        parts = [(found, 0)]
                    else:  # NAME=value without spaces
                        cut = found.index("=") + 1
                        before, parts = before + found[:cut], [(found[cut:], cut)]
                    for value, cut in parts:
                        if len(value) >= LEAST_LENGTH:
                            rows[0].append(at + text)
                            # bytes that continue a character do not count
                            rows[1].append(int(np.count_nonzero(w.data[low:start + cut] & 0xC0 != 0x80)))
                            rows[2].append(value)
                            rows[3].append(features(value, before, after))
                            spans.add((start + cut, start + cut + len(value)))
                for text, (low, high) in enumerate(zip(w.bounds[:-1].tolist(), w.bounds[1:].tolist())):
                    body = w.data[low:high].tobytes()
                    for hit in assigned.finditer(body):
                        value = hit[hit.lastindex] if hit.lastindex < 3 else hit[3].rstrip(b",;.)]}>")
                        start = hit.start(hit.lastindex)
                        end = start + len(value)
                        if len(value) < 4 or (low + start, low + end) in spans:
                            continue
                        found = value.decode("utf-8", "ignore")
                        before = body[max(0, start - _CONTEXT):start].decode("utf-8", "ignore")
                        rows[0].append(at + text)
                        rows[1].append(len(body[:start].decode("utf-8", "ignore")))
                        rows[2].append(found)
                        rows[3].append(features(found, before, body[end:end + 8].decode("utf-8", "ignore")))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows[0], pa.int64())), pa.array(rows[1], pa.int32()),
                     pa.array(rows[2], pa.string()), pa.array(rows[3], pa.list_(pa.float64()))],
                    ["doc_id", "start", "secret", "f"])

    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    schema = T.StructType([texts.schema[0], T.StructField("start", T.IntegerType()), T.StructField("secret", T.StringType()),
                           T.StructField("f", T.ArrayType(T.DoubleType()))])
    found = texts.mapInArrow(candidates, schema).withColumn("features", array_to_vector("f"))
    return (model.transform(found).select("doc_id", "start", "secret", vector_to_array("probability")[1].alias("probability"))
            .filter(F.col("probability") >= least))


def redact_secrets(documents: DataFrame, model: RandomForestClassificationModel, least: float = 0.5) -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by ``[secret]``; other rows and columns
    stay as they are.  Only texts with a candidate are moved."""
    some = F.coalesce(F.col("text").rlike(_RUN) | F.col("text").rlike(_ASSIGNED), F.lit(False))
    hit = stored(documents.filter(some).withColumn("__row", F.monotonically_increasing_id()), "candidates")
    found = (find_secrets(hit.select(F.col("__row").alias("doc_id"), "text"), model, least)
             .groupBy(F.col("doc_id").alias("__found")).agg(F.sort_array(F.collect_set(F.struct(F.length("secret").alias("n"), "secret")), asc=False).alias("__secrets")))

    def masked(t, s):
        # a short secret can also be a part of other words, which stay
        alone = F.concat(F.lit(r"(?<![\p{L}\p{N}])\Q"), F.replace(s["secret"], F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E(?![\p{L}\p{N}])"))
        return F.when(s["n"] < LEAST_LENGTH, F.regexp_replace(t, alone, F.lit(MASK))).otherwise(F.replace(t, s["secret"], F.lit(MASK)))

    text = F.aggregate(F.coalesce("__secrets", F.array().cast("array<struct<n:int,secret:string>>")), F.col("text"), masked)
    return (documents.filter(~some)
            .union(hit.join(found, F.col("__row") == F.col("__found"), "left").withColumn("text", text).select(documents.columns)))
