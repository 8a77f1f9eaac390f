"""Master data: directories, counts, visibility scopes and bulk rule checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comanda.functions.joins import bounded
from comanda.functions.text import strip_text

COMPANY_ROLES = ("CompanyAdmin", "Restaurant", "Production Plant", "Business User")


def plant_restaurant_counts(plants: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Restaurants per production plant, inactive ones and other tenants' included."""
    counts = restaurants.groupBy(F.col("production_plant_id").alias("id")).agg(
        F.count(F.lit(1)).alias("restaurant_count")
    )
    return plants.join(counts, "id", "left").select(
        "id", "name", "company_id", "is_active", F.coalesce("restaurant_count", F.lit(0)).alias("restaurant_count")
    )


def company_overview(companies: DataFrame, restaurants: DataFrame, users: DataFrame) -> DataFrame:
    """Per tenant: restaurant and user counts and its CompanyAdmin usernames by user id."""
    rc = restaurants.groupBy(F.col("company_id").alias("id")).agg(F.count(F.lit(1)).alias("restaurant_count"))
    uc = users.groupBy(F.col("company_id").alias("id")).agg(
        F.count(F.lit(1)).alias("user_count"),
        F.sort_array(
            F.collect_list(F.when(F.col("role") == "CompanyAdmin", F.struct("id", "username")))
        ).alias("_admins"),
    )
    return companies.join(rc, "id", "left").join(uc, "id", "left").select(
        "id", "name", "domain", "is_active",
        F.coalesce("restaurant_count", F.lit(0)).alias("restaurant_count"),
        F.coalesce("user_count", F.lit(0)).alias("user_count"),
        F.coalesce(F.transform("_admins", lambda a: a["username"]), F.array().cast("array<string>")).alias("admins"),
    )


def org_directory(users: DataFrame, companies: DataFrame, restaurants: DataFrame, plants: DataFrame) -> DataFrame:
    """Users with the names of their tenant, restaurant and plant (NULL when unknown)."""
    c = companies.select(F.col("id").alias("company_id"), F.col("name").alias("company_name"))
    r = restaurants.select(F.col("id").alias("restaurant_id"), F.col("name").alias("restaurant_name"))
    p = plants.select(F.col("id").alias("production_plant_id"), F.col("name").alias("plant_name"))
    return (
        users.join(bounded(c), "company_id", "left")
        .join(bounded(r), "restaurant_id", "left")
        .join(bounded(p), "production_plant_id", "left")
        .select("id", "username", "role", "subrole", "company_name", "restaurant_name", "plant_name")
    )


def restaurant_directory(restaurants: DataFrame, plants: DataFrame) -> DataFrame:
    """Restaurants with their plant's name."""
    p = plants.select(F.col("id").alias("production_plant_id"), F.col("name").alias("plant_name"))
    return restaurants.join(bounded(p), "production_plant_id", "left")


def scope_rows(users: DataFrame, restaurants: DataFrame) -> DataFrame:
    """The ``(user_id, restaurant_id)`` pairs whose sales each user may see in analytics."""
    rest = restaurants.select(
        F.col("id").alias("_rid"), F.col("company_id").alias("_rc"), F.col("production_plant_id").alias("_rp")
    )
    company_wide = users.where(
        (F.col("role") == "CompanyAdmin") | ((F.col("role") == "Business User") & F.col("restaurant_id").isNull())
    ).where(F.col("company_id").isNotNull())
    by_company = company_wide.join(bounded(rest), F.col("company_id") == F.col("_rc")).select(
        F.col("id").alias("user_id"), F.col("_rid").alias("restaurant_id")
    )
    bound = users.where(F.col("role").isin("Business User", "Restaurant") & F.col("restaurant_id").isNotNull()).select(
        F.col("id").alias("user_id"), "restaurant_id"
    )
    plant_users = users.where((F.col("role") == "Production Plant") & F.col("production_plant_id").isNotNull())
    by_plant = plant_users.join(bounded(rest), F.col("production_plant_id") == F.col("_rp")).select(
        F.col("id").alias("user_id"), F.col("_rid").alias("restaurant_id")
    )
    return by_company.unionByName(bound).unionByName(by_plant).distinct()


def apply_scope(df: DataFrame, visible: DataFrame, user_id: int) -> DataFrame:
    """Keep the rows of ``df`` (with ``restaurant_id``) that ``user_id`` may see."""
    allowed = visible.where(F.col("user_id") == user_id).select("restaurant_id")
    return df.join(bounded(allowed), "restaurant_id", "left_semi")


def _duplicates(df: DataFrame, entity: str, keys: list, rule: str) -> DataFrame:
    counted = df.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    return counted.where((F.col("_n") > 1) & F.col(keys[-1]).isNotNull()).select(
        F.lit(entity).alias("entity"), "id", F.lit(rule).alias("rule")
    )


def master_data_violations(
    companies: DataFrame, plants: DataFrame, restaurants: DataFrame, users: DataFrame, products: DataFrame
) -> DataFrame:
    """Every broken admission rule as ``(entity, id, rule)``."""
    dom = companies.withColumn("_dom", F.lower(strip_text(F.col("domain"))))
    dup_domain = _duplicates(dom, "company", ["_dom"], "duplicate_domain")
    plant_co = bounded(plants.select(F.col("id").alias("_pid"), F.col("company_id").alias("_pco")))
    rest_co = bounded(restaurants.select(F.col("id").alias("_rid"), F.col("company_id").alias("_rco")))
    rest_plant = (
        restaurants.join(plant_co, F.col("production_plant_id") == F.col("_pid"))
        .where(F.col("_pco") != F.col("company_id"))
        .select(F.lit("restaurant").alias("entity"), "id", F.lit("plant_of_other_company").alias("rule"))
    )
    u = users
    user_rest = (
        u.join(rest_co, F.col("restaurant_id") == F.col("_rid"))
        .where(~F.col("_rco").eqNullSafe(F.col("company_id")))
        .select(F.lit("user").alias("entity"), "id", F.lit("restaurant_of_other_company").alias("rule"))
    )
    user_plant = (
        u.join(plant_co, F.col("production_plant_id") == F.col("_pid"))
        .where(~F.col("_pco").eqNullSafe(F.col("company_id")))
        .select(F.lit("user").alias("entity"), "id", F.lit("plant_of_other_company").alias("rule"))
    )
    role_rules = u.select(
        "id",
        F.explode(
            F.array_compact(
                F.array(
                    F.when((F.col("role") == "Restaurant") & F.col("restaurant_id").isNull(), F.lit("missing_restaurant")),
                    F.when(
                        (F.col("role") == "Production Plant") & F.col("production_plant_id").isNull(),
                        F.lit("missing_plant"),
                    ),
                    F.when(
                        F.col("company_id").isNotNull() & ~F.coalesce(F.col("role").isin(*COMPANY_ROLES), F.lit(False)),
                        F.lit("bad_role"),
                    ),
                )
            )
        ).alias("rule"),
    ).select(F.lit("user").alias("entity"), "id", "rule")
    dup_user = _duplicates(u.where(F.col("company_id").isNotNull()), "user", ["company_id", "username"],
                           "duplicate_username")
    dup_sku = _duplicates(products, "product", ["company_id", "sku"], "duplicate_sku")
    parts = [dup_domain, rest_plant, user_rest, user_plant, role_rules, dup_user, dup_sku]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()
