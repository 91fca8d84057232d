"""Secret scanning: candidate strings judged by a random forest trained on labelled findings.

A pattern proposes long runs of credential characters, values assigned to words
like "password", and passwords in addresses. A random forest then removes false positives, looking at a candidate's length, its changes between
letters, digits and signs, how much of it dictionary words cover, whether it
stands in a path or address, and the words beside it. The trained forest becomes
a column expression, so texts are scanned where they are read: no shuffle, no
Python code.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Characters of the text before and behind a candidate that the forest looks at.
CONTEXT = 40
MASK = "[SECRET]"

# Words that often stand beside credentials, and beside harmless identifiers.
SECRET_WORDS = "api[_ -]?key|token|secret|passw(or)?d|pwd|credential|authorization|bearer|private[_ -]?key"
HARMLESS_WORDS = "commit|merged?|reverts?|reverted|checkout|cherry-pick|parent|tree|branch|md5(sum)?|sha-?[0-9]*|checksum|digest|hash|version|uuid|guid|etag|revision|example|sample|phone|card"
# A candidate is the password of an address, ...
_ADDRESS = r"(?<=:)(?<=://[^\s/:@]{0,64}:)[^\s/]{6,}(?=@)"
# ... a value of 6 or more characters assigned to a secret word (the first two tests only save time), ...
_ASSIGNED = (
    r"(?<=[=:>\s\"'])(?<=[=:>]\s{0,3}[\"']?)"
    rf"(?<=(?i:{SECRET_WORDS})s?[_0-9]{{0,3}}[\"'\]\\]{{0,3}}\s{{0,3}}(?:=>|:=|[=:])\s{{0,3}}[\"']?)"
    r"(?:(?<=\")[^\s\"]{6,}|(?<=')[^\s']{6,}|(?<![\"'])(?![\"']|(?i:bearer|basic)\s)\S{5,}[^\s\"'`,;.)\]}>])"
)
# ... or a whole run of 16 or more credential characters with a digit among the first 65.
_RUN = r"(?<![A-Za-z0-9+/_.-])(?=[A-Za-z+/_.-]{0,64}[0-9])[A-Za-z0-9+/_.-]{15,}[A-Za-z0-9+/_-]={0,2}"
CANDIDATE = f"{_ADDRESS}|{_ASSIGNED}|{_RUN}"
# Words that people write inside identifiers, file names and placeholders.
DICTIONARY = (
    "example|sample|test|your|here|name|file|path|user|data|index|image|page|version|release|config|default|value|"
    "change|insert|placeholder|dummy|local|host|server|client|static|public|main|type|form|list|item|order|report|"
    "http|https|www|com|org|html|mail|the|and|for|key|token|secret|password|"
    "none|null|true|false|string|required|optional|undefined|environ|getpass|request|self"
)

# Feature name: SQL over a candidate ``c`` with its ``value`` and the text ``before`` and ``behind`` it.
FEATURES = {
    "length": "length(c.value)",
    "transitions": "regexp_count(c.value, '(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])|(?<=[a-z])(?=[A-Z])') / length(c.value)",
    "digits": "length(regexp_replace(c.value, '[^0-9]', '')) / length(c.value)",
    "signs": "length(regexp_replace(c.value, '[A-Za-z0-9]', '')) / length(c.value)",
    "dictionary": f"(length(c.value) - length(regexp_replace(lower(c.value), '{DICTIONARY}', ''))) / length(c.value)",
    "distinct": "size(array_distinct(split(c.value, ''))) / least(length(c.value), 32)",
    "path": "cast(c.before rlike '[/\\\\\\\\@]$|://[^ ]*$' or c.value rlike '^/|/.*/|[.](com|org|html?|png|jpg|txt)' as int)",
    "assigned": "cast(c.before rlike '[=:] *[\"\\']?$' as int)",
    "quoted": "cast(c.before rlike '[\"\\']$' and c.behind rlike '^[\"\\']' as int)",
    "address": "cast(c.before rlike '://[^ /]*:$' and c.behind like '@%' as int)",
    "tight": "cast(c.before rlike '=[\"\\']?$|[\"\\']$' as int)",
    "word": "cast(c.value rlike '^[A-Za-z]?[a-z]+$' as int)",
    "code": "cast(c.value rlike '^[$%][{(A-Z]|^<|[(\\\\[]|^[*.x#-]+$|^[A-Za-z_]+([.][A-Za-z_]+)+$' as int)",
    "secret_word": f"cast(lower(c.before) rlike '({SECRET_WORDS})[^a-z]*$' as int)",
    "link": "cast(c.before rlike '(https?:/|www[.])[^ \"]*$' as int)",
    "inline": "cast(c.before rlike 'base64, *$|integrity=.sha[0-9]+-$' or c.value rlike '^sha[0-9]+-' as int)",
    "file_behind": "cast(c.behind rlike '^ [ *]?[^ ]*[A-Za-z0-9_-][.][a-z][a-z0-9]{0,4}([ ,;)\\\\n]|$)' as int)",
    "harmless_word": f"cast(lower(c.before) rlike '({HARMLESS_WORDS})[^a-z]*$' as int)",
}


def starter_findings(spark: SparkSession, copies: int = 60) -> DataFrame:
    """Made-up labelled findings to start from: ``value``, ``before``, ``behind`` and ``is_secret``.

    Each of the forms below is filled with ``copies`` different values made from
    hashes. Teams add findings that people have reviewed.
    """
    hex40, hex64 = "sha1(string(id))", "sha2(string(id), 256)"
    base64 = "translate(base64(unhex(sha2(string(id), 256))), '+/=', 'xYz')"
    long64 = f"repeat({base64}, 6)"
    pick = lambda turn, options: (
        f"element_at(split('{options}', ' '), int(1 + pmod(xxhash64(id, {turn}), {len(options.split())})))")
    nouns = "horse river dragon correct battery staple summer monkey purple winter silver falcon tiger orange pass"
    first, second, third = (pick(turn, nouns) for turn in range(3))
    sign, number = pick(3, "! # $ % & * + ? @ ^ _ -"), "string(pmod(xxhash64(id, 4), 990) + 10)"
    mixed = f"concat(initcap({first}), {number}, {sign}, {second})"
    swapped = f"translate(concat(initcap({first}), {sign}, {second}), 'eoi', '301')"
    joined = f"concat(initcap({first}), initcap({second}), initcap({third}))"
    prose = pick(5, "required string always forgotten optional should expired incorrect invalid undefined returns between"
                    " please choose another everything number because cannot missing nothing enter")
    code = pick(6, "getpass.getpass() os.environ[ config.password self.secret ${DB_PASSWORD} <password> ******** request.token"
                   " settings.SECRET_KEY get_token() process.env.TOKEN <your-token> %(password)s xxxxxxxx $DB_PASSWORD input( args.password")
    blank = pick(7, "password your_password yourpassword your-secret string example undefined secret your_token")
    # (value, text before, text behind, is it a secret)
    forms = [
        (hex40, 'token = "', '" then', 1),
        (hex40, "api_key: ", " and", 1),
        (hex40, "the token ", " of", 1),
        (hex64, "SECRET=", "", 1),
        (f"substr({base64}, 1, 32)", "password: '", "',", 1),
        (f"substr({base64}, 1, 40)", 'aws_secret_access_key = "', '"', 1),
        (f"concat('ghp_', substr({base64}, 1, 36))", "use ", " for", 1),
        (f"concat('sk-', substr({base64}, 1, 40))", 'key = "', '"', 1),
        (f"concat('AKIA', upper(substr({hex40}, 1, 16)))", "id ", " in", 1),
        (f"concat(substr({base64}, 1, 20), '.', substr({base64}, 5, 30))", "Authorization: Bearer ", "", 1),
        *[(value, before, behind, 1) for value in (mixed, swapped, joined, f"substr({base64}, 1, 10)") for before, behind in (
            ("password: '", "'"), ("PASSWORD=", ""), ("the password: ", " and"), ("postgres://app:", "@db"))],
        (f"concat({first}, {second})", 'password = "', '"', 1),
        (f"concat({first}, {second})", "DB_PASSWORD=", "", 1),
        (f"concat({first}, {number})", "pwd=", " ", 1),
        (f"concat({first}, {second})", "mysql://root:", "@localhost", 1),
        (prose, "the password: ", " to", 0),
        (prose, "token: ", ",", 0),
        (f"initcap({prose})", "Secret: ", " a", 0),
        (code, "password = ", "", 0),
        (code, "token=", ",", 0),
        (code, 'secret: "', '"', 0),
        (blank, 'password: "', '"', 0),
        (blank, "password=", " ", 0),
        (blank, "https://user:", "@example.com", 0),
        (hex40, "commit ", " fixed", 0),
        (hex64, "sha256: ", "", 0),
        *[(hex40, before, behind, 0) for before, behind in (("merged ", " into main"), ("git checkout ", ""), ("parent ", ""))],
        *[(digest, "", behind, 0) for digest in ("md5(string(id))", hex40, hex64)
          for behind in ("  release.tar.gz", " *setup.exe", "  ./docs/guide.pdf")],
        (long64, 'src="data:image/png;base64,', '"', 0),
        (long64, "url(data:font/woff2;base64,", ")", 0),
        (f"substr({base64}, 1, 34)", "https://video.example.com/playlist?list=", " for", 0),
        (f"substr({base64}, 1, 22)", "see https://www.example.com/watch?id=", "", 0),
        (f"substr({base64}, 1, 32)", "https://docs.example.com/d/", " and", 0),
        (hex40, "https://api.example.com/v1?api_key=", " for", 1),
        (f"substr({base64}, 1, 32)", "https://api.example.com/list?token=", "", 1),
        (hex40, "", " and", 1),
        (f"substr({base64}, 1, 40)", "", " ", 1),
        (f"concat(substr({hex40}, 1, 8), '-', substr({hex40}, 9, 4), '-4', substr({hex40}, 14, 3), '-a', substr({hex40}, 18, 3), '-', substr({hex40}, 21, 12))", "uuid ", " was", 0),
        ("concat('4', substr(string(1000000000000000 + pmod(xxhash64(id), 899999999999999)), 2))", "the ", " on", 0),
        ("concat('your-token-here-', string(id))", 'token = "', '"', 0),
        ("concat('example_password_', string(id))", "password: ", "", 0),
        (f"concat('static/images/', substr({hex40}, 1, 6), '/index.html')", "see /", " for", 0),
        (f"concat('www.example', string(id), '.com/page/', substr({hex40}, 1, 8))", "https://", " and", 0),
        ("concat('user.name.', string(id), '-mail', string(id), '.example.com')", "to ", " now", 0),
        ("concat('release-version-', string(id), '.0.1')", "the ", " is", 0),
        ("concat('report_', string(20200000 + id), '_final_', string(id))", "open ", " and", 0),
        ("repeat(string(pmod(id, 9) + 1), 18)", "", " ", 0),
        ("concat(repeat('-', 16), string(pmod(id, 9)))", "", "", 0),
    ]
    rows = [
        f"SELECT {value} AS value, {_text(before)} AS before, {_text(behind)} AS behind, {label} AS is_secret"
        f" FROM range({i * copies}, {(i + 1) * copies})"
        for i, (value, before, behind, label) in enumerate(forms)
    ]
    return spark.sql(" UNION ALL ".join(rows))


def _text(value: str) -> str:
    return "'" + value.replace("'", "\\'") + "'"


def train(findings: DataFrame, trees: int = 20, depth: int = 6, seed: int = 7) -> RandomForestClassificationModel:
    """Fit the forest on labelled findings (columns as in ``starter_findings``; null texts count as empty)."""
    filled = findings.na.fill("", ["value", "before", "behind"]).where("value != ''")
    filled = filled.select("is_secret", F.struct("value", "before", "behind").alias("c"))
    features = filled.select("is_secret", *[F.expr(f"double({sql})").alias(name) for name, sql in FEATURES.items()])
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(features).coalesce(1)
    forest = RandomForestClassifier(labelCol="is_secret", numTrees=trees, maxDepth=depth, seed=seed)
    return forest.fit(rows.select("is_secret", "features"))


def _expression(tree: str) -> str:
    """A tree's printed form as nested SQL conditions on the features of ``f``."""
    names = list(FEATURES)
    lines = [line.strip() for line in tree.splitlines() if re.match(r"\s*(If|Else|Predict)", line)]

    def read(at: int) -> tuple[str, int]:
        if lines[at].startswith("Predict"):
            return f"{float(lines[at].split(':')[1])}D", at + 1
        number, bound = re.match(r"If \(feature (\d+) <= (\S+)\)", lines[at]).groups()
        low, at = read(at + 1)
        high, at = read(at + 1)  # past the line "Else"
        return f"if(f.{names[int(number)]} <= {float(bound)!r}D, {low}, {high})", at

    return read(0)[0]


def scan(docs: DataFrame, text: str, model: RandomForestClassificationModel, *keep: Column | str) -> DataFrame:
    """The columns ``keep`` with ``findings`` and ``clean_text``, one row for each row of ``docs``.

    ``findings`` is an array of every candidate in text order: ``start`` (code
    points before it), ``length``, ``value``, ``score`` (share of trees that
    call it a secret) and ``is_secret`` (more than half do). ``clean_text`` has
    ``[SECRET]`` in place of each secret. A null text has no findings and stays
    null; a text without candidates stays as it is.
    """
    chosen = docs.select(*keep, F.col(text).alias("__text"))
    names = chosen.columns[:-1]
    pattern = CANDIDATE.replace("\\", "\\\\").replace("'", "\\'")
    found = chosen.withColumn("__values", F.expr(f"regexp_extract_all(__text, '{pattern}', 0)"))
    # The text between candidates; null where there is no candidate, which skips all that follows.
    found = found.withColumn("__rest", F.expr(f"if(size(__values) > 0, split(__text, '{pattern}', -1), null)"))
    placed = found.withColumn("__placed", F.expr(f"""
        aggregate(zip_with(__values, slice(__rest, 1, size(__values)), (v, r) -> length(r) + length(v)),
                  array(0), (ends, n) -> concat(ends, array(element_at(ends, -1) + n)))"""))
    seen = placed.withColumn("__seen", F.expr(f"""
        transform(__values, (v, i) -> struct(v as value, get(__placed, i) + length(get(__rest, i)) as start,
            right(concat(coalesce(get(__values, i - 1), ''), get(__rest, i)), {CONTEXT}) as before, left(get(__rest, i + 1), {CONTEXT}) as behind))"""))
    measures = ", ".join(f"double({sql}) as {name}" for name, sql in FEATURES.items())
    votes = " + ".join(_expression(tree.toDebugString) for tree in model.trees)
    judged = seen.withColumn("__features", F.expr(f"transform(__seen, c -> struct({measures}))"))
    judged = judged.withColumn("__scores", F.expr(f"transform(__features, f -> ({votes}) / {len(model.trees)})"))
    findings = F.expr("""
        if(__rest is null, array(), zip_with(__seen, __scores, (c, score) -> struct(
            bigint(c.start) as start, bigint(length(c.value)) as length, c.value as value,
            score as score, score > 0.5 as is_secret)))""")
    clean = F.expr(f"""
        if(exists(__scores, s -> s > 0.5),
           concat(array_join(zip_with(slice(__rest, 1, size(__values)),
                                      zip_with(__values, __scores, (v, s) -> if(s > 0.5, '{MASK}', v)),
                                      (r, v) -> concat(r, v)), ''), element_at(__rest, -1)),
           __text)""")
    return judged.select(*names, findings.alias("findings"), F.coalesce(clean, "__text").alias("clean_text"))
