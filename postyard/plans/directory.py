"""Jobs that publish what is known of accounts: a directory of registered addresses and
the history of every profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postyard.functions.ids import digit_id
from postyard.functions.text import ascii_lower
from postyard.operators import profiles as PR
from postyard.operators.common import pick_per_key
from postyard.operators.components import connected_components
from postyard.operators.handles import classify_handles
from postyard.plans import sqlparts as S
from postyard.session import cut_lineage, new_run_id, output_root
from postyard.sinks import files
from postyard.sources.tables import read_table


def address_directory(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Every registered address with its stored name tag, the handle its owner claimed last
    and the profile that handle resolves to, written as a new version of
    ``<out>/address_directory``. Claims match an address whatever its letter case; the last
    claim counts even if its handle is missing or unusable."""
    claims = classify_handles(read_table(spark, base, "owner_claims")).where(F.col("address").isNotNull())
    claims = pick_per_key(claims.select(ascii_lower(F.col("address")).alias("_owner"), "handle", "lookup_key",
                                        "claimed_at", "claim_id"), ["_owner"], ["claimed_at", "claim_id"])
    found = PR.found_by_key(read_table(spark, base, "lookup_replies")).select(
        "lookup_key", digit_id(F.col("id")).alias("profile_id"), "username")
    # Claims without a usable handle skip this join, so they never meet in one task.
    profiles = claims.where(F.col("lookup_key").isNotNull()).join(found, "lookup_key").select(
        "_owner", "profile_id", "username")
    tags = read_table(spark, base, "name_tags").groupBy("id").agg(F.max("name_tag").alias("name_tag"))
    rows = (read_table(spark, base, "addresses").join(tags, "id", "left")
            .withColumn("_owner", ascii_lower(F.col("address")))
            .join(claims.select("_owner", "handle"), "_owner", "left").join(profiles, "_owner", "left")
            .select("id", "address", "name_tag", "handle", "profile_id", "username"))
    return files.write_and_read(rows, f"{(out_dir or output_root(spark)).rstrip('/')}/address_directory")


ADDRESS_DIRECTORY_SQL = f"""WITH {S.CLASSIFIED.replace('handle_sources', 'owner_claims')}, {S.ENTRIES}, {S.FOUND},
claims AS (SELECT lower(address) AS owner, handle, lookup_key FROM classified WHERE address IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY lower(address) ORDER BY claimed_at DESC, claim_id DESC) = 1)
SELECT a.id, a.address, t.name_tag, c.handle, {S.digit_id('f.id')} AS profile_id, f.username
FROM addresses a LEFT JOIN (SELECT DISTINCT id, name_tag FROM name_tags) t ON t.id = a.id
LEFT JOIN claims c ON c.owner = lower(a.address) LEFT JOIN found f ON f.lookup_key = c.lookup_key"""


HISTORY_COLUMNS = ("profile_id", "version", "username", "name", "description", "location", "public_metrics",
                   "valid_from", "valid_to")


def profile_history(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Every version of each profile with its period of validity. With ``out_dir``, the
    history last written there is extended; replies it already covers change nothing."""
    sightings = PR.profile_sightings(read_table(spark, base, "lookup_replies"))
    table = f"{(out_dir or output_root(spark)).rstrip('/')}/profile_history" + ("" if out_dir else f"/{new_run_id()}")
    stored = files.read_current(spark, table)
    if stored is not None:
        known = stored.withColumnRenamed("valid_from", "requested_at").select(*sightings.columns)
        sightings = sightings.unionByName(known)
    return files.write_and_read(PR.profile_versions(sightings), table).select(*HISTORY_COLUMNS)


PROFILE_HISTORY_SQL = """
WITH e AS (SELECT reply_id, requested_at, generate_subscripts(data, 1) AS pos, unnest(data, recursive := false) AS p
           FROM lookup_replies WHERE data IS NOT NULL),
o AS (SELECT *, row_number() OVER w AS n, lag(p) OVER w AS before FROM e WHERE p.id IS NOT NULL
      WINDOW w AS (PARTITION BY p.id ORDER BY requested_at, reply_id, pos)),
v AS (SELECT * FROM o WHERE n = 1 OR p IS DISTINCT FROM before)
SELECT p.id AS profile_id, (row_number() OVER w)::INTEGER AS version, p.username, p.name, p.description, p.location,
  p.public_metrics, requested_at AS valid_from, lead(requested_at) OVER w AS valid_to
FROM v WINDOW w AS (PARTITION BY p.id ORDER BY requested_at, reply_id, pos)
"""


def owner_clusters(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Addresses that lead to the same owner: all that a chain of shared accounts joins, each
    cluster named after its smallest address, written as a new version of
    ``<out>/owner_clusters``. An account is an accepted handle in lower case; addresses are
    compared whatever their letter case."""
    given = [read_table(spark, base, name).select("address", "handle") for name in ("owner_claims", "handle_sources")]
    claims = classify_handles(given[0].unionByName(given[1])).where("address is not null and lookup_key is not null")
    # Addresses sort before accounts, so the smallest member of a cluster is an address.
    links = claims.select(F.concat(F.lit("0"), ascii_lower(F.col("address"))).alias("a"),
                          F.concat(F.lit("1"), "lookup_key").alias("b")).distinct()
    members = cut_lineage(connected_components(links))
    is_address = F.col("node").startswith("0")
    sizes = members.groupBy("component").agg(F.count_if(is_address).alias("addresses"), F.count_if(~is_address).alias("accounts"))
    rows = members.where(is_address).join(sizes, "component").select(
        F.substring("node", 2, 2 ** 31 - 1).alias("address"), F.substring("component", 2, 2 ** 31 - 1).alias("cluster"),
        "addresses", "accounts")
    return files.write_and_read(rows, f"{(out_dir or output_root(spark)).rstrip('/')}/owner_clusters")


_CLAIMS = "(SELECT address, handle FROM owner_claims UNION ALL SELECT address, handle FROM handle_sources)"

OWNER_CLUSTERS_SQL = f"""
WITH RECURSIVE {S.CLASSIFIED.replace('handle_sources', _CLAIMS)},
claims AS (SELECT DISTINCT lower(address) AS address, lookup_key AS account FROM classified
  WHERE address IS NOT NULL AND lookup_key IS NOT NULL),
reach AS (SELECT address AS start, address FROM claims
  UNION SELECT r.start, b.address FROM reach r JOIN claims a USING (address) JOIN claims b USING (account)),
clusters AS (SELECT start AS address, min(address COLLATE "binary") AS cluster FROM reach GROUP BY start)
SELECT k.address, cluster, n.addresses, n.accounts FROM clusters k JOIN
  (SELECT cluster, count(DISTINCT address) AS addresses, count(DISTINCT account) AS accounts
   FROM clusters JOIN claims USING (address) GROUP BY cluster) n USING (cluster)
"""
