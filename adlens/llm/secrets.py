"""Secrets in documents: candidates by pattern, false positives removed by a random forest.

A candidate is every long run of key characters, whatever stands after a word like
``password`` and an equals sign or colon, and the password of a connection string.  The
forest judges it by its length, the changes between kinds of characters, how much of it is
made of dictionary words, whether it looks like a path, and the words around it.  The
dictionary is counted from the corpus.  The forest is trained on labelled findings: texts
written by rule from the phrases below, with made-up keys and harmless strings.  Everything
runs as DataFrame operations and MLlib stages.
"""

from __future__ import annotations

import random
import string

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.session import broadcast_if_small, cut_lineage

#: Length of a run of key characters from which it is a candidate without a word that names it.
MIN_LENGTH = 16
CONTEXT_CHARACTERS = 40
THRESHOLD = 0.6
TREES, DEPTH, SEED = 30, 8, 5
#: Findings that the forest is trained on.
LABELLED_FINDINGS = 4000

#: Words that name a secret when a value follows.
SECRET_NAMES = "(?i:passw(?:or)?d|passphrase|pwd|secret|token|credentials?|api[_-]?key|access[_-]?key|auth[_-]?key)"
#: The quoted or unbroken value after such a word, without the sentence's punctuation.  The
#: first lookbehind is quick and rules out nearly every place.
_NAMED_VALUE = (
    f"(?<=[=:]\\s?[\"']?)(?<={SECRET_NAMES}[\"']?\\s?[=:]\\s?[\"']?)"
    "(?:(?<=[\"'])[^\\s\"']{4,}(?=[\"'])|[^\\s\"'<>,;]{3,}[^\\s\"'<>,;.!?)])"
)
#: The password between a connection string's user and host.
_LOGIN = "(?<=:)(?<=://[^\\s:/@]{1,64}:)[^\\s/@]{4,}(?=@)"
#: A run of key characters that doesn't end with a full stop, with base64 padding.
_KEY_RUN = f"(?<![A-Za-z0-9+/_.-])[A-Za-z0-9+/_.-]{{{MIN_LENGTH - 1},}}[A-Za-z0-9+/_-]={{0,2}}"
CANDIDATE = f"{_NAMED_VALUE}|{_LOGIN}|{_KEY_RUN}"

#: The dictionary holds the words that most documents use, up to this number.
DICTIONARY_WORDS = 20_000
#: Parts of a candidate that the dictionary is asked for: words by their capitals.
_WORD_PARTS = "[A-Z]?[a-z]{2,}|[A-Z]{3,}"
#: Words of code and documentation that stand where a secret would.
STAND_INS = "api example sample placeholder changeme password secret token your insert here test dummy none null value required user config key string".split()
#: Words before a candidate that speak for a secret, and those that speak against one.
SECRET_WORDS = "token|secret|passw|pwd|api|auth|bearer|credential|private|access|key"
HARMLESS_WORDS = "sha|md5|digest|checksum|commit|revision|uuid|hash|etag|build|see|file|path|image|card|phone|call|order|invoice"

#: Made-up surroundings of made-up secrets; %s stands for the key.
SECRET_PHRASES = [
    'token = "%s"', "api_key: %s", "password=%s", 'secret = "%s" and then', "Authorization: Bearer %s", "export AUTH_TOKEN=%s",
    'access key "%s"', "the private key is %s for now", "credentials %s", "PWD='%s'",
]
#: Surroundings that make a value of any length a candidate.
NAMED_PHRASES = ['password = "%s"', "password: %s", 'token = "%s"', "secret=%s", "PWD='%s'", "passwd: '%s'", "api_key=%s", "postgres://admin:%s@db.host/x", "ftp://u:%s@host"]
HARMLESS_PHRASES = ["see %s for more", "the file %s was read", "card %s is blocked", "and %s of the", "order %s has left", "then %s came", "image %s", "%s"]
#: Surroundings of the names of hosts.
ADDRESS_PHRASES = ["write to ann.7@%s today", "mail joe@%s", "see https://%s for more", "from %s"]
#: Surroundings in which a key is only the digest of something public.
DIGEST_PHRASES = ["commit %s fixed it", "sha256 %s", "md5 checksum: %s", "revision %s", "build %s failed", "etag: %s"]

FEATURES = ["length", "transitions", "distinct", "digits", "upper", "symbols", "words_covered", "slashes", "dots", "secret_words", "harmless_words", "assigned", "login", "variable", "address"]


def dictionary(docs: DataFrame, text: str = "text", size: int = DICTIONARY_WORDS) -> DataFrame:
    """``word``: the lower-case words that most documents hold, at most ``size``; ties by the word."""
    words = docs.select(F.explode(F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit("[a-z]{3,}"), F.lit(0)))).alias("word"))
    return words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(size).select("word")


def candidates(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """One row per candidate: ``secret``, the text ``before`` and ``after`` it, and ``position`` in code points from 0."""
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in ("secret", "before", "after", "position")]
    found = docs.filter(F.col(text).rlike(CANDIDATE)).select(
        *kept, F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)).alias("__secrets"), F.split(text, CANDIDATE).alias("__around")
    )
    # The text between candidates gives each one its surroundings and, summed up, its position.
    lengths = F.transform(F.arrays_zip(F.col("__around").alias("a"), F.col("__secrets").alias("s")), lambda x: F.struct(
        F.char_length(x["a"]).alias("gap"), F.coalesce(F.char_length(x["s"]), F.lit(0)).alias("own")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("all"))
    positions = F.aggregate(lengths, start, lambda s, x: F.struct(
        (s["at"] + x["gap"] + x["own"]).alias("at"), F.concat(s["all"], F.array(s["at"] + x["gap"])).alias("all")))["all"]
    return found.withColumn("__positions", positions).select("*", F.posexplode("__secrets").alias("__i", "secret")).select(
        *kept, "secret", F.get("__positions", F.col("__i")).alias("position"),
        F.right(F.get("__around", F.col("__i")), F.lit(CONTEXT_CHARACTERS)).alias("before"),
        F.left(F.get("__around", F.col("__i") + 1), F.lit(CONTEXT_CHARACTERS)).alias("after"),
    )


def with_features(found: DataFrame, words: DataFrame) -> DataFrame:
    """Add the columns that the forest looks at; ``words`` is a ``dictionary``."""
    secret, length = F.col("secret"), F.char_length("secret")
    parts = found.select("secret").distinct().select("secret", F.explode(F.regexp_extract_all("secret", F.lit(_WORD_PARTS), F.lit(0))).alias("part"))
    words = words.union(words.sparkSession.createDataFrame([(w,) for w in STAND_INS], "word string")).distinct()
    known = parts.join(broadcast_if_small(words), F.lower("part") == F.col("word")).groupBy("secret").agg(F.sum(F.char_length("part")).alias("__known"))
    found = found.join(known, "secret", "left")
    without = lambda pattern: length - F.char_length(F.regexp_replace(secret, pattern, ""))
    kinds = F.translate(F.regexp_replace(F.regexp_replace(F.regexp_replace(secret, "[a-z]", "a"), "[A-Z]", "B"), "[0-9]", "1"), "+/_=.-", "------")
    runs = F.char_length(F.regexp_replace(kinds, r"(.)\1+", "$1"))
    features = {
        "length": F.least(length, F.lit(200)),
        "transitions": (runs - 1) / length,
        "distinct": F.size(F.array_distinct(F.split(secret, ""))) / F.least(length, F.lit(64)),
        "digits": without("[0-9]") / length,
        "upper": without("[A-Z]") / length,
        "symbols": without("[^A-Za-z0-9]") / length,
        "words_covered": F.coalesce("__known", F.lit(0)) / length,
        "slashes": without("/"),
        "dots": without("[.]"),
        "secret_words": F.lower("before").rlike(SECRET_WORDS).cast("int"),
        "harmless_words": F.lower("before").rlike(HARMLESS_WORDS).cast("int"),
        "assigned": F.col("before").rlike("""[=:]\\s*["']?$""").cast("int"),
        "login": F.col("before").rlike("://[^\\\\s/@]*:$").cast("int"),
        "address": F.col("before").rlike("(@|//)$").cast("int"),
        # Written like a variable or a call, as in ${KEY} or get_key().
        "variable": secret.rlike("^[$]?[{(]|[})]$").cast("int"),
    }
    return found.select("*", *[f.cast("double").alias(f"__{name}") for name, f in features.items()]).drop("__known")


def labelled_findings(words: DataFrame, n: int = LABELLED_FINDINGS) -> DataFrame:
    """``text, label``: made-up findings, half of them secrets; harmless ones are made of dictionary words."""
    rng = random.Random(SEED)
    parts = [r.word for r in words.orderBy("word").limit(DICTIONARY_WORDS).collect() if len(r.word) < 12] + STAND_INS
    run = lambda characters, size: "".join(rng.choice(characters) for _ in range(size))
    compound = lambda mark, size=None: mark.join(rng.choice(parts) for _ in range(size or rng.randint(4, 8)))
    syllable = lambda: rng.choice("bcdfghklmnprstvwz") + rng.choice("aeiou") + rng.choice(["", "", "n", "r", "s", "t", "ch", "pf"])
    invented_word = lambda: "".join(syllable() for _ in range(rng.randint(8, 12)))
    base64, signs = string.ascii_letters + string.digits + "+/_-", "!$%&*#+?=^~|"
    keys = [
        lambda: run("0123456789abcdef", rng.choice([32, 40, 64])), lambda: run(base64, rng.randint(20, 48)),
        lambda: run(string.ascii_letters + string.digits, rng.randint(20, 40)), lambda: "sk_live_" + run(base64[:62], 24),
        lambda: "AKIA" + run(string.ascii_uppercase + string.digits, 16),
    ]
    # A word with some letters changed, and digits or signs behind it.
    leet = lambda: "".join({"a": "4", "e": "3", "o": "0", "i": "1"}.get(c, c) if rng.random() < 0.6 else c for c in rng.choice(parts).capitalize())
    passwords = [
        lambda: leet() + rng.choice(signs) + run(string.digits, rng.randint(1, 4)), lambda: rng.choice(parts) + run(string.digits, rng.randint(1, 4)) + rng.choice(["", "!", "pw", "x"]),
        lambda: run(string.ascii_letters + string.digits + signs + "@", rng.randint(8, 24)), lambda: run(string.ascii_letters + string.digits, rng.randint(8, 15)), *keys,
    ]
    harmless = [
        lambda: compound(""), lambda: compound("").capitalize(), lambda: compound("").upper(), invented_word, lambda: invented_word().capitalize(), lambda: "/" + compound("/"), lambda: compound("-") + ".html",
        lambda: run(string.digits, 16), lambda: rng.choice("x-_0") * rng.randint(16, 60), lambda: "YOUR_" + compound("_").upper(), lambda: compound("_"),
    ]
    stand_ins = [
        lambda: rng.choice(parts), lambda: rng.choice(STAND_INS), lambda: rng.choice(STAND_INS).upper(), lambda: rng.choice("*x.-") * rng.randint(4, 12), lambda: compound("_", 2), lambda: compound(".", 2),
        lambda: "${" + compound("_", 2).upper() + "}", lambda: compound("_", 2) + "()", lambda: "{{" + rng.choice(parts) + "}}", lambda: "YOUR_" + compound("_", 3).upper(),
    ]
    rows = []
    for i in range(n):
        if i % 4 == 1:
            rows.append((rng.choice(SECRET_PHRASES) % rng.choice(keys)(), 1.0))
        elif i % 4 == 3:
            rows.append((rng.choice(NAMED_PHRASES) % rng.choice(passwords)(), 1.0))
        elif i % 8 == 0:
            rows.append((rng.choice(DIGEST_PHRASES) % keys[0](), 0.0))
        elif i % 16 == 4:
            rows.append((rng.choice(ADDRESS_PHRASES) % f"{rng.choice(parts)}{rng.choice(['', rng.randint(0, 99)])}.{compound('-', 1)}.{rng.choice(['com', 'org', 'net'])}", 0.0))
        elif i % 8 == 2:
            rows.append((rng.choice(NAMED_PHRASES) % rng.choice(stand_ins)(), 0.0))
        else:
            rows.append((rng.choice(HARMLESS_PHRASES + SECRET_PHRASES) % rng.choice(harmless)(), 0.0))
    # Ordinary words before a finding must not decide about it.
    rows = [(f"{compound(' ', rng.randint(1, 6))} {text}" if rng.random() < 0.8 else text, label) for text, label in rows]
    return words.sparkSession.createDataFrame(rows, "text string, label double")


def _assembled(found: DataFrame, words: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=[f"__{f}" for f in FEATURES], outputCol="__features").transform(with_features(found, words))


def train(findings: DataFrame, words: DataFrame) -> RandomForestClassificationModel:
    """Learn from labelled texts (``text, label``), whose candidates all share the text's label."""
    forest = RandomForestClassifier(
        featuresCol="__features", labelCol="label", probabilityCol="__probability", predictionCol="__prediction", rawPredictionCol="__raw",
        numTrees=TREES, maxDepth=DEPTH, seed=SEED,
    )
    return forest.fit(_assembled(candidates(findings, keep=["label"]), words))


def find_secrets(
    docs: DataFrame, model: RandomForestClassificationModel, words: DataFrame, text: str = "text", keep: list[str] | None = None, threshold: float = THRESHOLD
) -> DataFrame:
    """One row per secret: the columns ``keep``, ``secret``, ``position``, ``before``, ``after`` and ``probability``.

    Null and empty texts have no secrets.  Repeated rows give repeated findings.  Columns of
    ``docs`` named like the new ones are replaced.
    """
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() != "probability"]
    judged = model.transform(_assembled(cut_lineage(candidates(docs, text, kept)), words))
    scored = judged.withColumn("probability", vector_to_array("__probability")[1]).filter(F.col("probability") >= threshold)
    return scored.drop("__features", "__raw", "__probability", "__prediction", *[f"__{f}" for f in FEATURES])
