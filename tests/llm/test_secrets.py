import pytest
from pyspark.sql import functions as F

from adlens.llm import secrets

DOCUMENTS = "doc_id long, text string, position string"


#: Enough words to tell text from keys.
WORDS = """
    about after again because before between both change city could country data different each even every example family file find first follow found
    from general give good great group hand have help high home house image index into just know large last later learn level library life light line
    list little local long made make many method model month most much name need never night number only open order other over page part people place
    plan point power private problem program project public question read right river round same school second see server set should show side site
    small some state still story study such system take tell than that their them then there these they thing think this those three through time
    token under until version very water week well were what when where which while will with word work world would write year your please
"""


@pytest.fixture(scope="module")
def words(spark):
    return secrets.dictionary(spark.createDataFrame([(WORDS,)], "text string")).persist()


@pytest.fixture(scope="module")
def model(words):
    return secrets.train(secrets.labelled_findings(words), words)


def test_dictionary_holds_the_words_of_most_documents(spark):
    docs = spark.createDataFrame([("The sea, the sky",), ("the sea",), ("The sun sun sun",), (None,)], "text string")
    assert [r.word for r in secrets.dictionary(docs, size=3).collect()] == ["the", "sea", "sky"]


def test_held_out_findings_are_told_apart(words):
    findings = secrets.labelled_findings(words, 3000).withColumn("part", F.pmod(F.xxhash64("text"), F.lit(4)))
    learnt = secrets.train(findings.filter("part > 0").select("text", "label"), words)
    held_out = secrets.find_secrets(findings.filter("part = 0"), learnt, words, keep=["label"], threshold=0.0)
    right = held_out.agg(F.avg(((F.col("probability") >= 0.5) == (F.col("label") == 1)).cast("int"))).first()[0]
    assert right > 0.95


def test_secrets_and_lookalikes(spark, model, words):
    # All keys are made up for this test.
    hex_key, other = "747e8edd6430861f24c6911d38d6f174e76a63b3", "Qm9vZ2llV29vZ2ll4hX8aPz1"
    docs = [
        (1, f'mentré token = "{hex_key}" çoule'), (2, f"É😀 api_key: {other}\npassword={hex_key}!"), (3, f"commit {hex_key} fixed it"),
        (4, "a long word thinghationerenceableness here"), (5, "card 4122859641637651"), (6, "see /usr/lib/python/site/index.html"),
        (7, 'token = "YOUR_TOKEN_HERE_PLEASE"'), (8, None), (9, ""), (10, "-" * 100_000), (1, f'mentré token = "{hex_key}" çoule'),
    ]
    df = spark.createDataFrame([(i, t, "clash") for i, t in docs], DOCUMENTS)
    got = secrets.find_secrets(df, model, words).collect()
    assert sorted((r.doc_id, r.secret) for r in got) == [(1, hex_key), (1, hex_key), (2, hex_key), (2, other)]
    texts = dict(docs)
    for r in got:
        assert texts[r.doc_id][r.position :].startswith(r.secret)
        assert texts[r.doc_id][: r.position].endswith(r.before)
    assert secrets.find_secrets(df.limit(0), model, words).count() == 0


def test_short_passwords_and_their_lookalikes(spark, model, words):
    # All passwords are made up for this test.
    held = {
        'password = "Tr0ub4dor&3"': "Tr0ub4dor&3", "use postgres://admin:hunter2pw@db.example.com/sales now": "hunter2pw",
        'token = "Zk8$wq!9Lm#2Vx@7Rt"': "Zk8$wq!9Lm#2Vx@7Rt", "password: Sn0wfall!77.": "Sn0wfall!77", "PWD='q7#Rt2w'": "q7#Rt2w",
    }
    harmless = [
        "password: required", 'password = "password"', "The password: please write it down.", "token=None", "secret = ********", 'api_key = "${API_KEY}"',
        "see http://example.com:8080/index", "mail to ann.12@mail4.example.com now", "and joe.7@server21.weather-station.org too", "at 10:30 they met: everyone came", 'passwd = "your_password"',
    ]
    df = spark.createDataFrame([(0, t, "") for t in [*held, *harmless]], DOCUMENTS)
    got = {r.text: r.secret for r in secrets.find_secrets(df, model, words, keep=["text"]).collect()}
    assert got == held
