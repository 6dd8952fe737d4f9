from chartlab.llm.url_filter import SITE_RULES, classify_urls, url_verdicts_job
from tests.helpers import load_rows
from tests.llm.corpora import collect_by_id

SCHEMA = "url string, host int, verdict int, other string"

# Synthetic URLs with their expected host, path, rule and verdict.
CASES = [
    (None, "", "", None, "allow"),
    ("", "", "", None, "allow"),
    ("example.net/en/", "", "", None, "allow"),
    ("http://A.Example.NET/fr/X?q#f", "a.example.net", "/fr/X", "net/", "block"),
    (
        "http://casino.example.net/en/1",
        "casino.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
    ("http://example.net?/en/", "example.net", "", None, "allow"),
    ("http://example.com/de/", "example.com", "/de/", "example.com/de/", "block"),
    ("x://É.test/a://b.net/\n", "É.test", "/a://b.net/\n", None, "allow"),
    ("http://Casino777.test/", "casino777.test", "/", None, "block"),
    ("http://a.test/?q=%76iagra", "a.test", "/", None, "block"),
    ("http://specialist.test/essex", "specialist.test", "/essex", None, "allow"),
    ("http://cheap-pills.test/", "cheap-pills.test", "/", None, "block"),
    ("http://pills.test/pills/pills", "pills.test", "/pills/pills", None, "allow"),
    ("http://free-online.test/", "free-online.test", "/", None, "allow"),
    (f"http://a.test/#{'a' * 500_000}/warez", "a.test", "/", None, "block"),
]


def test_site_rules_take_precedence_over_keywords(spark):
    pages_df = spark.createDataFrame(
        [(case[0], 0, 0, "kept") for case in CASES * 2], SCHEMA
    )
    classified_df = classify_urls(pages_df.coalesce(1), SITE_RULES)
    rows = classified_df.select(
        "url", "host", "path", "rule", "verdict", "other"
    ).collect()
    assert rows == [(*case, "kept") for case in CASES * 2]


def test_empty_input_without_rules(spark):
    assert not classify_urls(spark.createDataFrame([], SCHEMA)).collect()


def test_job_classifies_all_pages_without_shuffle(spark, small_dir, capsys):
    verdicts_df = url_verdicts_job(spark, small_dir)
    verdicts_df.explain()
    plan = capsys.readouterr().out
    assert (
        "Exchange" not in plan
        and "html" not in plan
        and plan.count("ArrowEvalPython") == 1
    )
    assert collect_by_id(verdicts_df).keys() == {
        row["page_id"] for row in load_rows(small_dir, "pages")
    }
