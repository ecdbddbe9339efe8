"""Whether a unit's metric depends on how many of its coworkers are treated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from experiment_analytics.functions.normal import normal_two_sided_p
from experiment_analytics.session import materialize
from experiment_analytics.spec import ExperimentSpec

# A sum of scores this small beside its terms is what rounding leaves of zero.
ROUNDING = 1e-12


def exposed_accounts(assignments: DataFrame, members: DataFrame, spec: ExperimentSpec) -> DataFrame:
    """``user_id, company_id, treated`` of every known account exposed to one of the two arms."""
    rows = assignments.where((F.col("experiment") == spec.experiment) & F.col("experiment_group").isin(spec.control, spec.treatment)
                             & F.col("occurred_at").isNotNull())
    accounts = rows.groupBy("user_id").agg(F.max((F.col("experiment_group") == spec.treatment).cast("int")).alias("treated"))
    return accounts.join(members.select("user_id", "company_id"), "user_id")


def coworker_spillover(units: DataFrame, accounts: DataFrame, value: str = "logins") -> DataFrame:
    """Per arm: the slope of ``value`` on the treated share of a unit's coworkers, with a standard
    error that lets units of one company vary together.

    The share leaves out the unit's own account; units without coworkers are left out. Within a
    company it depends only on whether the account itself is treated, so units are first summed
    by company and treatment. All further steps work on these sums, and a very large company
    never gathers in one task.
    """
    own = accounts.select("user_id", "company_id", "treated")
    companies = own.groupBy("company_id").agg(F.count("*").alias("exposed"), F.sum("treated").alias("treated_all"))
    cells = (units.where(F.col("role").isNotNull()).select("experiment_group", "user_id", F.col(value).alias("y")).join(own, "user_id")
             .groupBy("experiment_group", "company_id", "treated").agg(F.count("*").alias("n"), F.sum("y").cast("double").alias("y")))
    cells = materialize(cells.join(companies, "company_id").where("exposed > 1").select(
        "experiment_group", "company_id", "n", "y", ((F.col("treated_all") - F.col("treated")) / (F.col("exposed") - 1)).alias("x")))

    # Each of these tables has a row per arm.
    means = cells.groupBy("experiment_group").agg(
        F.sum("n").alias("users"), F.count_distinct("company_id").alias("companies"), (F.sum(F.col("n") * F.col("x")) / F.sum("n")).alias("mx"),
        (F.sum("y") / F.sum("n")).alias("my"), (F.min("x") == F.max("x")).alias("flat"))
    around = cells.join(F.broadcast(means), "experiment_group").withColumn("dx", F.col("x") - F.col("mx"))
    slopes = around.groupBy("experiment_group").agg(
        F.sum(F.col("n") * F.col("dx") ** 2).alias("s"), F.sum(F.col("dx") * (F.col("y") - F.col("n") * F.col("my"))).alias("sxy"))
    slopes = slopes.select("experiment_group", "s", F.try_divide("sxy", "s").alias("slope"))
    fitted = around.join(F.broadcast(slopes), "experiment_group")
    deviation, fit = F.col("y") - F.col("n") * F.col("my"), F.col("slope") * F.col("n") * F.col("dx")
    scores = fitted.groupBy("experiment_group", "company_id").agg(
        F.sum(F.col("dx") * (deviation - fit)).alias("score"), F.sum(F.abs("dx") * (F.abs(F.col("y")) + F.abs(F.col("n") * F.col("my")) + F.abs(fit))).alias("size"))
    errors = scores.groupBy("experiment_group").agg(F.sqrt(F.sum(F.col("score") ** 2)).alias("score"), F.sum("size").alias("size"))

    defined = (F.col("users") >= 3) & (F.col("companies") > 1) & ~F.col("flat")
    error = F.when(F.col("score") <= F.col("size") * ROUNDING, 0.0).otherwise(F.try_divide("score", "s"))
    found = means.join(slopes, "experiment_group").join(errors, "experiment_group").select(
        "experiment_group", "users", "companies", F.when(defined, F.col("slope")).alias("slope"), F.when(defined, error).alias("std_error"))
    return found.withColumn("z", F.try_divide("slope", "std_error")).withColumn("p_value", normal_two_sided_p("z"))
