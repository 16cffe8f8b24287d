"""Column functions on made-up edge cases."""

from pyspark.sql import functions as F

from lakeshelf.functions import email
from lakeshelf.session import unique_name

# Made-up profiles: complete, missing address, JSON null, extra object, truncated text.
PROFILES = [
    ('{"first_name":"Zoë","last_name":"Lee","gender":"F","address":{"street":"1 A St","city":"X","country":" China"}}',),
    ('{"first_name":"Bo","last_name":"Ng"}',),
    ('{"first_name":null,"last_name":"Oh","address":{"country":"FRANCE"}}',),
    ('{"First_name":"Case","loyalty":{"tier":"gold"},"address":{"country":"Spain"}}',),
    ('{"first_name":"Cut","address":{"coun',),
    (None,),
]


# Made-up emails: plain, no '@', two '@', trailing space, upper-case ending, NULL.
EMAILS = [("a@shop.com",), ("nobody",), ("x@y@z.org",), ("s@uni.edu ",), ("U@BIG.COM",), (None,),
          ("q@site.io",)]


def test_email_functions(spark):
    spark.createDataFrame(EMAILS, "email STRING").createOrReplaceTempView("emails_t")
    url = unique_name("url")
    site = unique_name("site")
    email.create_url_function(spark, url, temporary=True)
    email.create_site_type_function(spark, site, temporary=True)
    dom = email.register_email_domain(spark, unique_name("dom"))
    got = spark.sql(f"SELECT email, {url}(email) u, {site}(email) s, {dom}(email) d FROM emails_t").collect()
    email.drop_function(spark, url, temporary=True)
    email.drop_function(spark, site, temporary=True)
    table = {r["email"]: (r["u"], r["s"], r["d"]) for r in got}
    assert table["a@shop.com"] == ("https://www.shop.com", "Commercial business", "shop.com")
    assert table["nobody"] == (None, None, None)
    assert table["x@y@z.org"] == ("https://www.y", "Non-profits organization", "y")
    assert table["s@uni.edu "] == ("https://www.uni.edu ", "Unknown extension for domain: uni.edu ", "uni.edu ")
    assert table["U@BIG.COM"][1] == "Unknown extension for domain: BIG.COM"
    assert table[None] == (None, None, None)
    assert table["q@site.io"][1] == "Unknown extension for domain: site.io"


def test_round_half_away_from_zero(spark):
    vals = [(2.5,), (-2.5,), (0.49,), (None,), (61.3,)]
    got = [r[0] for r in spark.createDataFrame(vals, "a DOUBLE").select(F.round("a")).collect()]
    assert got == [3.0, -3.0, 0.0, None, 61.0]
