"""Predict the account for an expense line.

The model is a naive Bayes classifier. Its classes differ by company, so it is stored as three
tables and scored with joins. The prior comes from the company's coding history for the vendor.
The features are the description's words and the log amount. Their statistics are pooled across
accounts with the same name (a topic), so small companies benefit from other companies' data.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookwright.functions.keys import ACCOUNT_KEY, COMPANY, DOCUMENT_KEY, LINE_KEY
from bookwright.operators.joins import look_up, salted_join
from bookwright.operators.sizing import rows_per_task
from bookwright.operators.staging import StagedTables
from bookwright.sources.scratch import materialize
from bookwright.sources.warehouse import Warehouse

_TXN_TYPES = ("bill", "purchase")
# Pseudocounts, in lines, that smooth per-vendor and per-word counts towards the broader distribution.
_VENDOR_SMOOTHING = 2
_WORD_SMOOTHING = 4
# Word weights are scaled down above this word count, since words in long texts are far from independent.
_FULL_WEIGHT_WORDS = 8


def expense_lines(staged: StagedTables) -> DataFrame:
    """Return the lines of live, dated bills and purchases, with the model's features.

    ``booked_account_id`` is null unless the line is coded to a live account.
    """
    headers = staged.documents(*_TXN_TYPES).filter("transaction_date IS NOT NULL")
    accounts = staged.table("accounts").selectExpr(
        "account_id AS account_expense_account_id",
        COMPANY,
        "account_id AS booked_account_id",
        f"coalesce(lower(trim(name)), concat({COMPANY}, '/', account_id)) AS booked_topic",
    )
    lines = staged.lines(
        _TXN_TYPES, "account_expense_account_id", "amount", "description"
    )
    lines = look_up(
        lines, accounts, ["account_expense_account_id", COMPANY], spread_by="txn_id"
    )
    return staged.join_headers(
        lines, headers.select(*DOCUMENT_KEY, "vendor_id", "transaction_date")
    ).selectExpr(
        *LINE_KEY,
        "vendor_id",
        "transaction_date",
        "booked_account_id",
        "booked_topic",
        r"array_distinct(regexp_extract_all(lower(upper(coalesce(description, ''))), r'\p{L}+', 0)) AS words",
        "log1p(abs(amount)) AS magnitude",
    )


@dataclass(frozen=True)
class ExpenseCodingModel:
    """Model tables: candidate accounts per company, line counts per vendor and account, and word weights per topic."""

    accounts: DataFrame
    vendors: DataFrame
    words: DataFrame

    @classmethod
    def train(cls, labelled_lines: DataFrame) -> ExpenseCodingModel:
        """Fit the model on ``expense_lines`` that have a booked account. The input is scanned several times."""
        labelled_lines = labelled_lines.withColumnsRenamed(
            {"booked_account_id": "account_id", "booked_topic": "topic"}
        )
        moments = {
            "lines": "1",
            "sized": "int(magnitude IS NOT NULL)",
            "sum": "magnitude",
            "squares": "magnitude * magnitude",
        }
        account_stats = labelled_lines.groupBy(*ACCOUNT_KEY, "topic").agg(
            *(
                F.expr(f"coalesce(sum({expr}), 0) AS {name}")
                for name, expr in moments.items()
            )
        )
        account_stats = materialize(account_stats, "coded-accounts")
        total_lines = account_stats.selectExpr("coalesce(sum(lines), 1)").first()[0]
        topics = (
            account_stats.groupBy("topic")
            .agg(*(F.expr(f"sum({name}) AS {name}") for name in moments))
            .selectExpr(
                "topic",
                f"lines / {total_lines} AS topic_share",
                "sum / greatest(sized, 1) AS mean",
                "(squares - sum * mean + 4) / (sized + 1) AS variance",
            )
        )
        accounts = account_stats.selectExpr(
            *ACCOUNT_KEY,
            "topic",
            f"lines / sum(lines) OVER (PARTITION BY {COMPANY}) AS company_share",
        ).join(topics.drop("topic_share"), "topic")
        with_vendor = labelled_lines.filter("vendor_id IS NOT NULL")
        vendors = with_vendor.groupBy("vendor_id", *ACCOUNT_KEY).agg(
            F.expr("count(*) AS vendor_lines")
        )
        words = (
            labelled_lines.selectExpr("explode(words) AS word", "topic")
            .groupBy("word", "topic")
            .count()
            .join(topics, "topic")
            .selectExpr(
                "word",
                "topic",
                f"log1p(count / ({_WORD_SMOOTHING} * topic_share)) AS weight",
            )
        )
        return cls(accounts, vendors, words)

    @classmethod
    def load(cls, warehouse: Warehouse) -> ExpenseCodingModel:
        """Load the most recently saved model from the warehouse."""
        return cls(
            *(warehouse.read(f"expense_coding_{field.name}") for field in fields(cls))
        )

    def save(self, warehouse: Warehouse) -> None:
        """Write the three model tables to the warehouse."""
        warehouse.replace_all(
            {
                f"expense_coding_{field.name}": getattr(self, field.name)
                for field in fields(self)
            }
        )

    def suggest(self, lines: DataFrame) -> DataFrame:
        """Predict the most likely account and its probability for ``expense_lines`` of companies seen in training.

        Each line is scored against only the accounts its own company has used. Word weights are first summed per
        topic, and a line is exploded into one row per candidate account only after its last shuffle.
        """
        line_columns = [*LINE_KEY, "booked_account_id"]
        vendor_history = self.vendors.groupBy("vendor_id", COMPANY).agg(
            _collect_map("account_id", "vendor_lines").alias("habits")
        )
        account_struct = "struct(account_id, topic, company_share, mean, variance)"
        candidate_accounts = self.accounts.groupBy(COMPANY).agg(
            F.expr(f"collect_list({account_struct}) AS chart")
        )
        salt_buckets_sql = f"int(count(*) DIV {max(rows_per_task(lines.sparkSession) // 8, 1)}) + 1 AS pieces"
        skewed_companies = materialize(
            lines.groupBy(COMPANY).agg(F.expr(salt_buckets_sql)).filter("pieces > 1"),
            "large-companies",
        )

        damping_sql = f"{_FULL_WEIGHT_WORDS} / greatest(size(words), {_FULL_WEIGHT_WORDS}) AS damping"
        features = lines.selectExpr(
            *line_columns, "vendor_id", "magnitude", damping_sql
        )
        features = features.join(self._topic_weights(lines), LINE_KEY, "left")
        features = look_up(
            features, vendor_history, ["vendor_id", COMPANY], spread_by="txn_id"
        )
        # The heavy tails of Student's t keep an outlier amount from dominating the vendor and word terms.
        amount_score = "coalesce(-ln(variance) / 2 - 3 * log1p(pow(magnitude - mean, 2) / (5 * variance)), 0)"
        log_prior = f"ln(coalesce(try_element_at(habits, account_id), 0) + {_VENDOR_SMOOTHING} * company_share)"
        word_score = "coalesce(try_element_at(weights, topic) * damping, 0)"
        return (
            salted_join(
                features, candidate_accounts, [COMPANY], skewed_companies, LINE_KEY
            )
            .selectExpr("*", "inline(chart)")
            .selectExpr(
                *line_columns,
                "account_id",
                f"round({log_prior} + {amount_score} + {word_score}, 9) AS score",
            )
            .groupBy(*line_columns)
            .agg(
                F.expr("max(struct(score, account_id)) AS best"),
                F.expr("sum(exp(score)) AS evidence"),
            )
            .selectExpr(
                COMPANY,
                "txn_type",
                "txn_id",
                "line_index",
                "booked_account_id",
                "best.account_id AS suggested_account_id",
                "round(exp(best.score) / evidence, 9) AS confidence",
            )
        )

    def _topic_weights(self, lines: DataFrame) -> DataFrame:
        """Sum word weights by topic into ``weights`` for each line with a known word, using its company's topics."""
        line_words = lines.selectExpr(*LINE_KEY, "explode(words) AS word")
        topics = self.accounts.groupBy(COMPANY).agg(
            F.collect_set("topic").alias("topics")
        )
        word_weights = (
            look_up(line_words.select("word", COMPANY).distinct(), topics, [COMPANY])
            .selectExpr("word", COMPANY, "explode(topics) AS topic")
            .join(self.words, ["word", "topic"])
        )
        return (
            line_words.join(
                materialize(word_weights, "word-weights"), ["word", COMPANY]
            )
            .groupBy(*LINE_KEY, "topic")
            .agg(F.expr("sum(weight) AS weight"))
            .groupBy(*LINE_KEY)
            .agg(_collect_map("topic", "weight").alias("weights"))
        )


def _collect_map(key: str, value: str) -> Column:
    """Aggregate a group's rows into a map. Group sizes here are bounded by a single company's account count."""
    return F.expr(f"map_from_entries(collect_list(struct({key}, {value})))")
