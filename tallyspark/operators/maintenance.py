"""Guarded changes to the ledger tables, applied as batches of requests.

Every request table carries a ``seq`` column giving request order.  A batch
is judged against the tables as they were before it; where several requests
hit one row or create one name, the lowest seq wins.  "Lowest seq per
target" is computed with a grouped minimum joined back (partial aggregation
keeps a hot target from landing in one task), never with a window over the
requests.  Each operator returns the next version of its table and, when
guarded, a status per request.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.functions.money import EXPENSE
from tallyspark.functions.periods import naive_timestamp
from tallyspark.functions.text import is_blank, stripped_or_null
from tallyspark.operators.ids import consecutive_ids
from tallyspark.operators.joins import categories_in_use, lowest_id_by_name, resolve_names
from tallyspark.schema import ACCOUNTS, CATEGORIES, MONEY

ACCOUNT_TYPES = ("bank", "wallet", "card")
CATEGORY_KINDS = ("expense", "income", "savings")

# Built-in categories (name, kind) a new ledger starts with, in id order, and
# its starting account (name, type, balance).
DEFAULT_CATEGORIES = [
    ("Groceries", "expense"), ("Utilities", "expense"), ("Rent", "expense"),
    ("Restaurants", "expense"), ("Shopping", "expense"), ("Other Activities", "expense"),
    ("Salary", "income"), ("Emergency Fund", "savings"),
]
DEFAULT_ACCOUNT = ("Checking", "bank", "2000.00")


def _settled(df: DataFrame) -> DataFrame:
    """Checkpoint judged requests (one row per request, so small) once, so the
    lookups in large tables behind them run once however often the result is used."""
    return df.checkpoint(eager=True)


def _lowest_seq_wins(df: DataFrame, key: Column | str, flag: str) -> DataFrame:
    """Mark with ``flag`` the rows holding the lowest seq of their non-null key."""
    k = F.col(key) if isinstance(key, str) else key
    firsts = (df.where(k.isNotNull()).groupBy(k.alias("_wk")).agg(F.min("seq").alias("_wseq")))
    joined = df.join(firsts, (k == firsts["_wk"]) & (df["seq"] == firsts["_wseq"]), "left")
    return joined.withColumn(flag, F.col("_wk").isNotNull() | k.isNull()).drop("_wk", "_wseq")


def _winners(claims: DataFrame) -> DataFrame:
    """The requests that win when (seq, key) claims are granted in seq order.

    A request wins unless an earlier winner holds one of its keys; a request
    that loses holds nothing.  Each pass settles every request that comes
    first for all its keys, and those that it shuts out, so the passes are as
    many as the longest chain of requests that wait for each other.
    """
    won = claims.select("seq").limit(0)
    claims = _settled(claims)
    while not claims.isEmpty():
        first = claims.groupBy("key").agg(F.min("seq").alias("first"))
        clear = (claims.join(first, "key").groupBy("seq").agg(F.bool_and(F.col("seq") == F.col("first")).alias("clear"))
                 .where("clear").select("seq"))
        clear = _settled(clear)
        taken = claims.join(clear, "seq", "left_semi").select("key").distinct()
        decided = claims.join(taken, "key", "left_semi").select("seq").distinct()
        claims = _settled(claims.join(decided, "seq", "left_anti"))
        won = won.unionByName(clear)
    return won


# --- entries -----------------------------------------------------------------

def validate_transactions(requests: DataFrame, accounts: DataFrame, categories: DataFrame,
                          dimensions_present: bool) -> DataFrame:
    """(seq, status) of quick-add requests, by the entry form's checks in order.

    ``no-dimensions`` when accounts or categories are empty, ``bad-amount``
    unless the amount is above 0, ``unknown-account`` unless the account name
    exists exactly, ``unknown-category`` unless a category of the request's
    type has that exact name, else ``ok``.
    """
    acc = lowest_id_by_name(accounts).select(F.col("_name").alias("_an"))
    cat = (categories.where(F.col("name").isNotNull() & F.col("kind").isNotNull())
           .select(F.col("name").alias("_cn"), F.col("kind").alias("_ck")).distinct())
    r = (requests.join(acc, requests["account"] == acc["_an"], "left")
         .join(cat, (F.col("category") == cat["_cn"]) & (F.col("type") == cat["_ck"]), "left"))
    status = (F.when(F.lit(not dimensions_present), F.lit("no-dimensions"))
              .when(F.col("amount").isNull() | (F.col("amount") <= 0), F.lit("bad-amount"))
              .when(F.col("_an").isNull(), F.lit("unknown-account"))
              .when(F.col("_cn").isNull(), F.lit("unknown-category"))
              .otherwise(F.lit("ok")))
    return r.select(*requests.columns, status.alias("status"))


def new_entries(requests: DataFrame, entries: DataFrame, accounts: DataFrame, categories: DataFrame,
                now: datetime) -> DataFrame:
    """Entry rows for requests (account and category names), numbered after the largest entry id in seq order."""
    resolved = resolve_names(requests, accounts, categories)
    numbered = consecutive_ids(resolved, ["seq"], entries, "id")
    return numbered.select("seq", "id", "account_id", "category_id", F.col("amount").cast(MONEY).alias("amount"),
                           "type", "date", "note", naive_timestamp(now).alias("created_at"))


# --- accounts ----------------------------------------------------------------

def _adds(requests: DataFrame) -> DataFrame:
    return requests.where(F.col("action") == "add").withColumn("_name", stripped_or_null(F.col("name")))


def add_status(requests: DataFrame, stored: DataFrame, alone: bool = False) -> DataFrame:
    """Per add request: ``blank``, ``exists`` (stored or by a lower-seq add) or ``added``.

    With ``alone``, here and below, each request is judged as if it were the only one.
    """
    stored_names = stored.where(F.col("name").isNotNull()).select(F.col("name").alias("_sn")).distinct()
    adds = _adds(requests)
    adds = _settled(adds.join(stored_names, adds["_name"] == stored_names["_sn"], "left"))
    marked = adds.withColumn("_first", F.lit(True)) if alone else _lowest_seq_wins(adds, "_name", "_first")
    status = (F.when(F.col("_name").isNull(), F.lit("blank"))
              .when(F.col("_sn").isNotNull() | ~F.col("_first"), F.lit("exists"))
              .otherwise(F.lit("added")))
    return marked.withColumn("status", status).drop("_sn", "_first")


def add_accounts(accounts: DataFrame, requests: DataFrame, now: datetime) -> DataFrame:
    """Next accounts: stored rows plus one row per new exact name, from its lowest-seq request."""
    added = add_status(requests, accounts).where(F.col("status") == "added")
    numbered = consecutive_ids(added, ["seq"], accounts, "id")
    rows = numbered.select("id", F.col("_name").alias("name"), "type",
                           F.coalesce("starting_balance", F.lit(0).cast(MONEY)).cast(MONEY).alias("starting_balance"),
                           naive_timestamp(now).alias("created_at"))
    return accounts.unionByName(rows)


def add_categories(categories: DataFrame, requests: DataFrame, now: datetime) -> DataFrame:
    """Next categories: stored rows plus one row per new exact name, whatever the kind clashes with."""
    added = add_status(requests, categories).where(F.col("status") == "added")
    numbered = consecutive_ids(added, ["seq"], categories, "id")
    rows = numbered.select("id", F.col("_name").alias("name"), "kind",
                           F.coalesce("is_default", F.lit(0)).cast("int").alias("is_default"),
                           naive_timestamp(now).alias("created_at"))
    return categories.unionByName(rows)


def _targets(requests: DataFrame, stored: DataFrame, name_col: str = "name") -> DataFrame:
    """Add ``_target``: the lowest stored id whose name equals the request's name exactly."""
    lowest = lowest_id_by_name(stored).select(F.col("_name").alias("_tn"), F.col("_id").alias("_target"))
    return requests.join(lowest, requests[name_col] == lowest["_tn"], "left").drop("_tn")


def update_account_status(requests: DataFrame, accounts: DataFrame, name_conflicts: bool = True) -> DataFrame:
    """Per update request: ``not-found``, ``conflict`` or ``updated``, with ``_target`` and ``_new``.

    The lowest seq wins per target account and, with ``name_conflicts``, per
    new name; the others get ``conflict``.
    """
    ups = _targets(requests.where(F.col("action") == "update"), accounts)
    ups = _settled(ups.withColumn("_new", stripped_or_null(F.col("new_name"))))
    found = F.col("_target").isNotNull()
    ups = _lowest_seq_wins(ups, F.when(found, F.col("_target")), "_first_target")
    if name_conflicts:
        ups = _lowest_seq_wins(ups, F.when(found, F.col("_new")), "_first_name")
    else:
        ups = ups.withColumn("_first_name", F.lit(True))
    status = (F.when(~found, F.lit("not-found"))
              .when(~(F.col("_first_target") & F.col("_first_name")), F.lit("conflict"))
              .otherwise(F.lit("updated")))
    return ups.withColumn("status", status).drop("_first_target", "_first_name")


def apply_account_updates(accounts: DataFrame, updates: DataFrame) -> DataFrame:
    """Set new names (non-empty after stripping) and, when flagged, new balances on updated targets."""
    won = updates.where(F.col("status") == "updated").select(
        F.col("_target").alias("_tid"), F.col("_new").alias("_new_name"),
        F.when(F.col("apply_balance") & F.col("starting_balance").isNotNull(),
               F.col("starting_balance")).alias("_new_balance"),
        (F.col("apply_balance") & F.col("starting_balance").isNotNull()).alias("_set_balance"))
    hit = F.col("_tid").isNotNull()
    return (accounts.join(won, accounts["id"] == won["_tid"], "left")
            .select("id",
                    F.when(hit & F.col("_new_name").isNotNull(), F.col("_new_name")).otherwise(F.col("name")).alias("name"),
                    "type",
                    F.when(hit & F.col("_set_balance"), F.col("_new_balance")).otherwise(F.col("starting_balance"))
                    .cast(MONEY).alias("starting_balance"),
                    "created_at"))


def account_request_outcomes(accounts: DataFrame, requests: DataFrame, now: datetime) -> tuple[DataFrame, DataFrame]:
    """A mixed batch of account adds and updates: (seq, action, status, id) and the next accounts table."""
    adds = add_status(requests, accounts)
    added = adds.where(F.col("status") == "added")
    numbered = consecutive_ids(added, ["seq"], accounts, "id").select("seq", F.col("id").alias("_new_id"))
    add_out = (adds.join(numbered, "seq", "left")
               .select("seq", "action", "status", F.col("_new_id").alias("id")))
    ups = update_account_status(requests, accounts, name_conflicts=False)
    up_out = ups.select("seq", "action", "status",
                        F.when(F.col("status") == "updated", F.col("_target")).alias("id"))
    new_rows = (added.join(numbered, "seq")
                .select(F.col("_new_id").alias("id"), F.col("_name").alias("name"), "type",
                        F.coalesce("starting_balance", F.lit(0).cast(MONEY)).cast(MONEY).alias("starting_balance"),
                        naive_timestamp(now).alias("created_at")))
    next_accounts = apply_account_updates(accounts, ups).unionByName(new_rows)
    return add_out.unionByName(up_out), next_accounts


# --- categories --------------------------------------------------------------

def rename_status(requests: DataFrame, categories: DataFrame, alone: bool = False) -> DataFrame:
    """Per rename request: ``blank``, ``taken``, ``not-found``, ``conflict`` or ``renamed``."""
    ren = _targets(requests.where(F.col("action") == "rename"), categories)
    ren = ren.withColumn("_new", stripped_or_null(F.col("new_name")))
    taken = categories.where(F.col("name").isNotNull()).select(F.col("name").alias("_taken")).distinct()
    ren = _settled(ren.join(taken, ren["_new"] == taken["_taken"], "left"))
    candidate = (F.col("name").isNotNull() & F.col("_new").isNotNull() & F.col("_taken").isNull()
                 & F.col("_target").isNotNull() & F.lit(not alone))
    ren = _lowest_seq_wins(ren, F.when(candidate, F.col("_target")), "_first_target")
    ren = _lowest_seq_wins(ren, F.when(candidate, F.col("_new")), "_first_name")
    status = (F.when(F.col("name").isNull() | F.col("_new").isNull(), F.lit("blank"))
              .when(F.col("_taken").isNotNull(), F.lit("taken"))
              .when(F.col("_target").isNull(), F.lit("not-found"))
              .when(~(F.col("_first_target") & F.col("_first_name")), F.lit("conflict"))
              .otherwise(F.lit("renamed")))
    return ren.withColumn("status", status).drop("_taken", "_first_target", "_first_name")


def apply_renames(categories: DataFrame, renames: DataFrame) -> DataFrame:
    won = renames.where(F.col("status") == "renamed").select(F.col("_target").alias("_tid"), F.col("_new").alias("_nn"))
    return (categories.join(won, categories["id"] == won["_tid"], "left")
            .select("id", F.coalesce(F.col("_nn"), F.col("name")).alias("name"), "kind", "is_default", "created_at"))


def delete_status(requests: DataFrame, categories: DataFrame, entries: DataFrame, alone: bool = False) -> DataFrame:
    """Per delete request: ``not-found``, ``default``, ``in-use``, ``conflict`` or ``deleted``."""
    dels = _targets(requests.where(F.col("action") == "delete"), categories)
    info = categories.select(F.col("id").alias("_tid"), F.coalesce("is_default", F.lit(0)).alias("_default"))
    used = categories_in_use(categories, entries).select(F.col("id").alias("_uid"))
    dels = _settled(dels.join(info, dels["_target"] == info["_tid"], "left")
                    .join(used, F.col("_target") == used["_uid"], "left"))
    candidate = F.col("_target").isNotNull() & (F.col("_default") != 1) & F.col("_uid").isNull() & F.lit(not alone)
    dels = _lowest_seq_wins(dels, F.when(candidate, F.col("_target")), "_first")
    status = (F.when(F.col("_target").isNull(), F.lit("not-found"))
              .when(F.col("_default") == 1, F.lit("default"))
              .when(F.col("_uid").isNotNull(), F.lit("in-use"))
              .when(~F.col("_first"), F.lit("conflict"))
              .otherwise(F.lit("deleted")))
    return dels.withColumn("status", status).drop("_tid", "_default", "_uid", "_first")


def apply_deletes(categories: DataFrame, deletes: DataFrame) -> DataFrame:
    """Remove every category row whose name a ``deleted`` request named."""
    gone = deletes.where(F.col("status") == "deleted").select(F.col("name").alias("_gone")).distinct()
    return categories.join(gone, categories["name"] == gone["_gone"], "left_anti")


def category_request_outcomes(categories: DataFrame, entries: DataFrame, requests: DataFrame,
                              now: datetime) -> tuple[DataFrame, DataFrame]:
    """A mixed batch of category adds, renames and deletes.

    Returns (seq, action, status, id) per request and the next categories
    table.  Adds are judged like ``add_categories`` and also refuse a kind
    other than expense, income or savings (``bad-kind``); a name that two
    requests would create goes to the lowest seq, and so does a row that a
    rename and a delete both hit.  The loser gets ``conflict``, or ``exists``
    if both add the name.  A refused request takes nothing from later ones.  Every
    request is judged once and the judged batch is checkpointed, so the
    table lookups behind it (the entries scan of the in-use check among
    them) run once.
    """
    none_long, none_text = F.lit(None).cast("bigint"), F.lit(None).cast("string")
    adds = add_status(requests, categories, alone=True)
    adds = adds.withColumn("status", F.when((F.col("status") == "added") & ~F.coalesce(
        F.col("kind").isin(*CATEGORY_KINDS), F.lit(False)), F.lit("bad-kind")).otherwise(F.col("status")))
    effects = (
        adds.select("seq", "action", "status", none_long.alias("_target"),
                    F.when(F.col("status") == "added", F.col("_name")).alias("_creates"),
                    "kind", "is_default", none_text.alias("_gone"))
        .unionByName(rename_status(requests, categories, alone=True).select(
            "seq", "action", "status", F.when(F.col("status") == "renamed", F.col("_target")).alias("_target"),
            F.when(F.col("status") == "renamed", F.col("_new")).alias("_creates"),
            none_text.alias("kind"), F.lit(None).cast("int").alias("is_default"), none_text.alias("_gone")))
        .unionByName(delete_status(requests, categories, entries, alone=True).select(
            "seq", "action", "status", F.when(F.col("status") == "deleted", F.col("_target")).alias("_target"),
            none_text.alias("_creates"), none_text.alias("kind"), F.lit(None).cast("int").alias("is_default"),
            F.when(F.col("status") == "deleted", F.col("name")).alias("_gone"))))
    effects = _settled(effects)
    claims = (effects.select("seq", F.concat(F.lit("row "), F.col("_target").cast("string")).alias("key"))
              .unionByName(effects.select("seq", F.concat(F.lit("name "), F.col("_creates")).alias("key"))))
    won = _winners(claims.where(F.col("key").isNotNull())).withColumn("_won", F.lit(True))
    judged = effects.join(won, "seq", "left")
    added_names = judged.where("_won AND action = 'add'").select(F.col("_creates").alias("_added")).distinct()
    applied = F.col("status").isin("added", "renamed", "deleted")
    final = _settled(judged.join(added_names, F.col("_creates") == F.col("_added"), "left").withColumn(
        "status", F.when(~applied | F.col("_won"), F.col("status"))
        .when((F.col("action") == "add") & F.col("_added").isNotNull(), F.lit("exists")).otherwise(F.lit("conflict"))))
    renamed = final.where((F.col("action") == "rename") & (F.col("status") == "renamed")).select(
        F.col("_target").alias("_tid"), F.col("_creates").alias("_nn"))
    gone = final.where((F.col("action") == "delete") & (F.col("status") == "deleted")).select("_gone").distinct()
    kept = (categories.join(renamed, categories["id"] == renamed["_tid"], "left")
            .select("id", F.coalesce(F.col("_nn"), F.col("name")).alias("name"), "kind", "is_default", "created_at"))
    kept = kept.join(gone, kept["name"] == gone["_gone"], "left_anti")
    added = final.where((F.col("action") == "add") & (F.col("status") == "added"))
    numbered = consecutive_ids(added, ["seq"], categories, "id")
    new_rows = numbered.select("id", F.col("_creates").alias("name"), "kind",
                               F.coalesce("is_default", F.lit(0)).cast("int").alias("is_default"),
                               naive_timestamp(now).alias("created_at"))
    ids = numbered.select("seq", F.col("id").alias("_added_id"))
    out = (final.join(ids, "seq", "left")
           .select("seq", "action", "status",
                   F.coalesce(F.col("_added_id"), F.when(F.col("status") == "renamed", F.col("_target")))
                   .alias("id")))
    return out, kept.unionByName(new_rows)


# --- setup checks, seeding ---------------------------------------------------

def validate_setup_rows(account_requests: DataFrame, category_requests: DataFrame,
                        budget_requests: DataFrame, categories: DataFrame) -> DataFrame:
    """(source, seq, status) of account adds, category adds and budget settings by the setup forms' checks."""
    acc = account_requests.where(F.col("action") == "add").select(
        F.lit("account").alias("source"), "seq",
        F.when(is_blank(F.col("name")), F.lit("blank-name"))
        .when(~F.coalesce(F.col("type").isin(*ACCOUNT_TYPES), F.lit(False)), F.lit("bad-type"))
        .when(F.col("starting_balance").isNull() | (F.col("starting_balance") < 0), F.lit("bad-amount"))
        .otherwise(F.lit("ok")).alias("status"))
    cat = category_requests.where(F.col("action") == "add").select(
        F.lit("category").alias("source"), "seq",
        F.when(is_blank(F.col("name")), F.lit("blank-name"))
        .when(~F.coalesce(F.col("kind").isin(*CATEGORY_KINDS), F.lit(False)), F.lit("bad-kind"))
        .otherwise(F.lit("ok")).alias("status"))
    expense_ids = categories.where(F.col("kind") == EXPENSE).select(F.col("id").alias("_eid")).distinct()
    bud = (budget_requests.join(expense_ids, budget_requests["category_id"] == expense_ids["_eid"], "left")
           .select(F.lit("budget").alias("source"), "seq",
                   F.when(F.col("_eid").isNull(), F.lit("not-expense"))
                   .when(F.col("amount").isNull() | (F.col("amount") < 0), F.lit("bad-amount"))
                   .otherwise(F.lit("ok")).alias("status")))
    return acc.unionByName(cat).unionByName(bud)


def seed_rows(spark: SparkSession, categories_empty: bool, accounts_empty: bool) -> DataFrame:
    """The rows seeding adds: built-in categories to an empty categories table and
    the starting account to an empty accounts table, each independently."""
    schema = T.StructType([
        T.StructField("table", T.StringType()), T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()), T.StructField("kind", T.StringType()),
        T.StructField("is_default", T.IntegerType()), T.StructField("type", T.StringType()),
        T.StructField("starting_balance", MONEY)])
    rows = []
    if categories_empty:
        rows += [("categories", i + 1, n, k, 1, None, None) for i, (n, k) in enumerate(DEFAULT_CATEGORIES)]
    if accounts_empty:
        name, typ, balance = DEFAULT_ACCOUNT
        rows.append(("accounts", 1, name, None, None, typ, Decimal(balance)))
    return spark.createDataFrame(rows, schema)


def seeded_tables(seed: DataFrame, now: datetime) -> tuple[DataFrame, DataFrame]:
    """The seed rows shaped as accounts and categories rows."""
    cats = seed.where(F.col("table") == "categories").select(
        "id", "name", "kind", "is_default", naive_timestamp(now).alias("created_at"))
    accs = seed.where(F.col("table") == "accounts").select(
        "id", "name", "type", "starting_balance", naive_timestamp(now).alias("created_at"))
    return (accs.select([F.col(f.name).cast(f.dataType) for f in ACCOUNTS.fields]),
            cats.select([F.col(f.name).cast(f.dataType) for f in CATEGORIES.fields]))
