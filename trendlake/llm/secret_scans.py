"""Secrets in texts: candidates by form, false positives removed by a random forest.

A candidate is whatever is assigned to the name of a secret, whole up to its closing
quote or the next blank, a block with a private key, or a long run of letters,
digits and signs with a digit in it.  Some leave no doubt by their form.  All
others, mostly numbers, addresses and file names, are judged by a forest trained from
labelled findings: by their length, how often the kind of character changes, how much of
them is made of known words, whether they are part of a path, and the words around them.
It doesn't see what the labels go by, so it learns from the values themselves.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.session import ensure_checkpoint_dir

MIN_LENGTH = 12
#: Enough for a value assigned to a secret's name; anything shorter is as common as plain numbers.
MIN_NAMED_LENGTH = 4
#: The forest is fitted on at most this many different labelled findings, half of them for each label, chosen by hash.
MAX_TRAINING_ROWS = 20_000
#: A word counts as known if this many documents have it.
MIN_WORD_DOCUMENTS = 3
_SECRET_NAME = r"(?:pass(?:word|wd|phrase)?|secret|token|api[_-]?key|access[_-]?key|private[_-]?key|credential)s?"
FEATURES = ["length", "changes", "digit_share", "upper_share", "hex", "known_share", "slashes", "dots", "word_before", "word_after"]
REDACTED = "[secret]"
_SIGNS = "A-Za-z0-9_+/.@~-"
#: What stands before a run, and the run; "=" belongs to it only as padding at its end.
_RUN = f"([^{_SIGNS}]*)([{_SIGNS}]+(?:={{1,2}}(?![={_SIGNS}]))?)"
#: The name at the end of a text that assigns what follows.
_NAME = r"([A-Za-z0-9_.-]+)[\\\"'`\])]*\s*[:=]{1,2}>?\s*[\\\"'`\[({]*$"
#: Signs that no name and no address goes across.
_BREAKS = "[,;<>{}|]+"
#: Characters kept of the words around a candidate.
_AROUND = 64


#: A secret's name and what is assigned to it: in quotes, or up to a blank, a tag or the next assignment; group 1 is all before the value.
_NAMED = (rf"((?i:{_SECRET_NAME})[\\\"'`\])]*+\s*+[:=]{{1,2}}+>?+\s*+)"
          r"""(?:(\\*+")([^"\n]+?)\\*+"|(\\*+')([^'\n]+?)\\*+'|((?:(?![&,;][\w.-]++["']?\s*+[:=]|</?[A-Za-z])\S)++))""")
#: A private key, encoded in lines; if its end is missing, as far as such lines go.
_KEY_BLOCK = (r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY[A-Z ]*-----"
              r"(?:(?s:.{1,20000}?)-----END [A-Z0-9 ]*PRIVATE KEY[A-Z ]*-----|(?:\s++[A-Za-z0-9+/=]{16,}+)*+)")


def named_findings(docs: DataFrame) -> DataFrame:
    """Values assigned to a secret's name, and private keys; columns as in ``findings``."""
    either = F.lit(f"{_KEY_BLOCK}|{_NAMED}")
    texts = docs.where(F.col("text").rlike(f"(?i){_SECRET_NAME}|PRIVATE KEY")).select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), F.regexp_extract_all("text", either, F.lit(0)).alias("found"),
        F.split("text", f"{_KEY_BLOCK}|{_NAMED}").alias("gaps"))

    def blanks(texts: Column, n: Column) -> Column:
        return F.aggregate(F.slice(texts, F.lit(1), n), F.lit(0), lambda sum, t: sum + F.size(F.split(t, r"\s+")) - 1)

    each = texts.select("doc_id", "text_hash", "found", "gaps", F.posexplode("found").alias("i", "match"))
    groups = [F.regexp_extract("match", _NAMED, i) for i in range(1, 7)]
    block = F.startswith("match", F.lit("-----BEGIN"))
    # A bare value may be followed by what closes the sentence or the list that it stands in.
    value = F.when(block, F.col("match")).otherwise(F.concat(groups[2], groups[4], F.regexp_replace(groups[5], r"""[.,;:)\]}"'`]+$""", "")))
    lead = F.when(block, "").otherwise(F.concat(groups[0], groups[1], groups[3]))
    around = F.lit(_AROUND)
    named = each.select(
        "doc_id", "text_hash", (blanks(F.col("gaps"), F.col("i") + 1) + blanks(F.col("found"), F.col("i")) + F.size(F.split(lead, r"\s+"))).alias("word_no"),
        F.right(F.regexp_extract(F.get("gaps", F.col("i")), r"(\S*)\s*$", 1), around).alias("before"),
        F.left(F.regexp_extract(F.get("gaps", F.col("i") + 1), r"^\S*\s*(\S*)", 1), around).alias("after"), F.lit(False).alias("in_link"),
        value.alias("value"), lead.alias("lead"),
        F.concat(F.regexp_extract(F.right(F.get("gaps", F.col("i")), around), "[A-Za-z0-9_.-]*$", 0), F.regexp_extract(lead, f"(?i){_SECRET_NAME}", 0)).alias("name"))
    # A plain word after a colon may be prose; a number assigned to a plural, as in max_tokens=4096, is a count.
    count = F.col("name").rlike("(?i)s$") & ~F.col("name").rlike("(?i)pass$") & F.col("value").rlike(r"^[0-9.]+$")
    prose = F.col("value").rlike(r"^\p{L}+$") & F.col("lead").rlike(r":\s*$")
    return named.where((F.length("value") >= MIN_NAMED_LENGTH) & ~count).withColumn("certain", ~prose)


def findings(docs: DataFrame) -> DataFrame:
    """Every candidate in every text, as ``doc_id, text_hash, word_no, before, after, in_link, value, name, lead, certain``.

    ``value`` is what may be secret, ``name`` what it is assigned to, ``before`` and
    ``after`` the words around its own; they are empty where there are none.  A word
    without blanks, such as an address or a line of JSON, can have many candidates.
    ``lead`` is the text from a secret's name to the value, ``certain`` whether that leaves no doubt.
    """
    rows = (docs.where(F.col("text").rlike("[0-9]"))
            .select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), F.split("text", r"\s+").alias("words"))
            .select("doc_id", "text_hash", "words", F.explode(F.filter(
                F.sequence(F.lit(1), F.size("words")),
                lambda i: (F.length(F.get("words", i - 1)) >= MIN_LENGTH) & F.get("words", i - 1).rlike("[0-9]"))).alias("word_no")))

    def word(i: Column) -> Column:
        return F.coalesce(F.get("words", i), F.lit(""))

    at, around = F.col("word_no") - 1, F.lit(_AROUND)
    # Only the ends of neighbours are kept, since each candidate of a word gets its own copy.
    parts = rows.select("doc_id", "text_hash", "word_no", F.right(word(at - 2), around).alias("second"), F.right(word(at - 1), around).alias("before"),
                        F.left(word(at + 1), around).alias("after"), F.posexplode(F.split(word(at), _BREAKS)).alias("part_no", "part"))
    runs = parts.where(F.col("part").rlike("[0-9]")).select(
        "doc_id", "text_hash", "word_no", "before", "after", F.contains("part", F.lit("://")).alias("in_link"),
        F.when(F.col("part_no") == 0, F.concat_ws(" ", "second", "before", F.lit(""))).otherwise("").alias("lead"),
        F.regexp_extract_all("part", F.lit(_RUN), F.lit(1)).alias("gaps"), F.regexp_extract_all("part", F.lit(_RUN), F.lit(2)).alias("runs"))
    found = runs.select("doc_id", "text_hash", "word_no", "before", "after", "in_link", F.explode(F.transform("runs", lambda run, i: F.struct(
        run.alias("run"), F.concat(F.right(F.coalesce(F.get("runs", i - 1), "lead"), F.lit(3 * _AROUND)), F.get("gaps", i)).alias("lead")))).alias("of"))
    return (found.where(F.col("of.run").rlike("[0-9]") & (F.length("of.run") >= MIN_LENGTH))
            .withColumn("value", F.regexp_replace("of.run", r"[.]+$", ""))
            .withColumn("name", F.when(F.startswith("value", F.lit("//")), "").otherwise(F.regexp_extract("of.lead", _NAME, 1))).drop("of")
            .where((F.length("value") >= MIN_LENGTH) & ~F.col("name").rlike(f"(?i){_SECRET_NAME}$"))
            .withColumns({"lead": F.lit(""), "certain": F.lit(False)}).unionByName(named_findings(docs)))


def known_words(docs: DataFrame) -> DataFrame:
    """Words of four letters or more that at least ``MIN_WORD_DOCUMENTS`` documents have."""
    words = F.array_distinct(F.filter(F.split(F.lower("text"), r"[^\p{L}]+"), lambda w: F.length(w) >= 4))
    return (docs.select(F.explode(words).alias("known")).groupBy("known").count()
            .where(F.col("count") >= MIN_WORD_DOCUMENTS).select("known"))


def with_features(found: DataFrame, known: DataFrame) -> DataFrame:
    """Add the columns of ``FEATURES`` to findings."""
    value = F.col("value")
    length = F.length(value).cast("double")

    def count(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)).cast("double")

    parts = (found.select("value").distinct()
             .select("value", F.explode(F.regexp_extract_all(F.lower("value"), F.lit(r"([a-z]{4,})"), 1)).alias("known"))
             .join(known, "known").groupBy("value").agg(F.sum(F.length("known")).alias("known_chars")))
    return found.join(parts, "value", "left").withColumns({
        "length": length,
        "changes": count("(?<=[a-z])[^a-z]|(?<=[A-Z])[^A-Z]|(?<=[0-9])[^0-9]") / length,
        "digit_share": count("[0-9]") / length, "upper_share": count("[A-Z]") / length,
        "hex": value.rlike("^([0-9a-f]+|[0-9A-F]+)$").cast("double"),
        "known_share": F.coalesce("known_chars", F.lit(0)) / length,
        "slashes": count("/") / length, "dots": count("[.]") / length,
        "word_before": F.col("before").rlike(r"^\p{L}+$").cast("double"), "word_after": F.col("after").rlike(r"^\p{L}+").cast("double")})


def certain_labels(found: DataFrame) -> DataFrame:
    """Label the findings whose form leaves no doubt: 1 for secrets, 0 for harmless, null for all others.

    Keys of known issuers and values assigned to a secret's name are secrets.
    Mail and network addresses, plain numbers and dates are not.
    """
    value = F.col("value")
    secret = value.rlike(r"^(AKIA|ASIA)[0-9A-Z]{16}$|^gh[pousr]_[0-9A-Za-z]{36}$|^xox[abpr]-[0-9A-Za-z-]{10,}$") | F.col("certain")
    harmless = value.rlike(r"^[^@]+@[^@]+[.][A-Za-z]+$|^[0-9.:/-]+$") | F.col("in_link")
    return found.withColumn("label", F.when(secret, 1.0).when(harmless, 0.0))


def judge_findings(found: DataFrame, labelled: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS, seed: int = 1) -> DataFrame:
    """Add ``probability`` and ``is_secret`` to findings, by a forest trained from labelled ones.

    Both have the columns of ``FEATURES``; ``labelled`` also has ``label``.  If it
    has no rows of one of the labels, nothing can be learned: the probability is
    then the share of secrets in it, or one half if it is empty.
    """
    # Equal findings are one row with their number as weight, so a frequent kind can't crowd out the others.
    kinds = labelled.groupBy("label", *FEATURES).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    harmless, secret = (kinds.where(F.col("label") == label).orderBy(F.xxhash64(*FEATURES)).limit(max_training_rows // 2) for label in (0, 1))
    rows = (VectorAssembler(inputCols=FEATURES, outputCol="features").transform(harmless.union(secret))
            .select("label", "weight", "features").checkpoint())
    n, share = rows.agg(F.count(F.lit(1)), F.avg("label")).first()
    if not n or share in (0.0, 1.0):
        judged = found.withColumn("probability", F.lit(0.5 if share is None else share))
    else:
        model = RandomForestClassifier(numTrees=30, maxDepth=8, seed=seed, probabilityCol="chances", featuresCol="features",
                                       weightCol="weight", bootstrap=False).fit(rows)
        judged = (model.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(found))
                  .withColumn("probability", vector_to_array("chances")[1]).drop("features", "chances", "rawPrediction", "prediction"))
    return judged.withColumn("is_secret", F.col("probability") > 0.5)


def scan_secrets(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """Every candidate in every text with its verdict.

    Returns ``doc_id, text_hash, word_no, value, lead, probability, is_secret``;
    ``word_no`` counts from 1, ``lead`` is what assigns the value to a secret's name.  A
    finding whose form is certain keeps that verdict, the forest decides about all others.  Without ``labelled`` findings (as ``findings`` gives
    them, with a ``label``), those of ``docs`` whose form is certain are used.
    Null and blank texts have no candidates.  Null and repeated ids stay.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select("doc_id", F.col("text").cast("string"))
    known = known_words(docs)
    found = certain_labels(with_features(findings(docs), known)).checkpoint()
    judged = judge_findings(found, found if labelled is None else with_features(labelled, known))
    return judged.select("doc_id", "text_hash", "word_no", "value", "lead", "probability",
                         F.coalesce(F.col("label") == 1, "is_secret").alias("is_secret"))


def redact_secrets(docs: DataFrame, scanned: DataFrame) -> DataFrame:
    """The same documents with ``[secret]`` in place of each secret found in them.

    A short one is replaced only where it is assigned to a secret's name.
    """
    secrets = (scanned.where("is_secret").select(F.coalesce("doc_id", F.lit(0)).alias("_id"), F.col("text_hash").alias("_text"),
                                                 F.struct(F.length("value").alias("size"), "value", "lead").alias("secret"))
               .groupBy("_id", "_text").agg(F.sort_array(F.collect_set("secret"), asc=False).alias("_secrets")))

    def replaced(text: Column, secret: Column) -> Column:
        return F.when(secret["size"] < MIN_LENGTH, F.replace(text, F.concat(secret["lead"], secret["value"]), F.concat(secret["lead"], F.lit(REDACTED)))
                      ).otherwise(F.replace(text, secret["value"], F.lit(REDACTED)))

    clean = F.aggregate("_secrets", F.col("text"), replaced)
    joined = docs.join(secrets, (F.coalesce(docs["doc_id"].cast("long"), F.lit(0)) == secrets["_id"])
                       & (F.xxhash64(docs["text"]) == secrets["_text"]), "left")
    return joined.select(*[F.coalesce(clean, F.col("text")).alias("text") if c == "text" else docs[c] for c in docs.columns])
