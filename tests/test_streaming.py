"""Streams split into several files, so each feed arrives over several micro-batches
(second transfer legs in later batches than the first), compared with the batch jobs."""

import pathlib

import pytest
from helpers import money, rows_of, source_frame, ts, write_sources
from pyspark.sql import functions as F

from ledgerflow.plans import flows as fl
from ledgerflow.plans import ledger as lg
from ledgerflow.operators.incremental import newest_revision
from ledgerflow.sources.schemas import SOURCE_SCHEMAS
from ledgerflow.sources.tables import Sources, source_path
from ledgerflow.streaming import feeds

SPLIT = ["deposits_classic", "deposits_plus", "term_deposit_postings", "card_postings", "posting_revisions"]


def deliver(spark, small, base, parts):
    """Add the given thirds of each feed to the tables below ``base``."""
    for name in SPLIT:
        df = Sources(spark, small).table(name)
        part = F.pmod(F.xxhash64(*df.columns), F.lit(3))
        for i in parts:
            df.where(part == i).coalesce(1).write.mode("append").parquet(source_path(base, name))


def static_tables(spark, small, base):
    for name in SOURCE_SCHEMAS:
        if name not in SPLIT:
            Sources(spark, small).table(name).coalesce(1).write.parquet(source_path(base, name))


@pytest.fixture(scope="module")
def split_base(spark, small, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("split"))
    static_tables(spark, small, base)
    deliver(spark, small, base, range(3))
    return base


def same_rows(a, b):
    cols = b.columns
    a = a.select(*cols)
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


def test_stream_cards_match_batch(spark, split_base, tmp_path):
    got = feeds.stream_card_postings(spark, split_base, str(tmp_path), max_files=1)
    same_rows(got, lg.card_transactions(Sources(spark, split_base)))


def test_stream_revisions_keep_newest(spark, split_base, tmp_path):
    got = feeds.stream_revision_dedup(spark, split_base, str(tmp_path), max_files=1)
    want = newest_revision(Sources(spark, split_base).posting_revisions)
    assert got.count() == want.count()
    pairs = got.select("key_hash", "last_updated_date").exceptAll(want.select("key_hash", "last_updated_date"))
    assert pairs.count() == 0


def test_stream_pairing_matches_batch(spark, split_base, tmp_path):
    got = feeds.stream_leg_pairing(spark, split_base, str(tmp_path), max_files=1)
    same_rows(got, lg.deposit_transactions(Sources(spark, split_base)))


def test_stream_daily_flows_match_snapshot(spark, split_base, tmp_path):
    got = feeds.stream_daily_flows(spark, split_base, str(tmp_path), max_files=1)
    same_rows(got, fl.daily_flows_snapshot(fl.FlowInputs(Sources(spark, split_base))))


def repeat_last_batches(store):
    """Take back the entries that say a query's last batch is done, as if it had stopped before them."""
    commits = [folder for folder in pathlib.Path(store).glob("**/commits") if folder.is_dir()]
    for folder in commits:
        last = max((f for f in folder.iterdir() if f.name.isdigit()), key=lambda f: int(f.name))
        last.unlink()
        (folder / f".{last.name}.crc").unlink(missing_ok=True)
    return len(commits)


def test_streams_resume_after_a_stop(spark, small, tmp_path):
    """Each query stops within its last batch, repeats it, and goes on with what came since."""
    base = str(tmp_path / "tables")
    static_tables(spark, small, base)
    deliver(spark, small, base, [0, 1])
    jobs = [feeds.stream_card_postings, feeds.stream_revision_dedup, feeds.stream_leg_pairing, feeds.stream_daily_flows]
    stores = [str(tmp_path / job.__name__) for job in jobs]
    for job, store in zip(jobs, stores, strict=True):
        job(spark, base, store)
        assert repeat_last_batches(store) > 0
    deliver(spark, small, base, [2])
    cards, revisions, pairs, flows = (job(spark, base, store) for job, store in zip(jobs, stores, strict=True))
    src = Sources(spark, base)
    same_rows(cards, lg.card_transactions(src))
    same_rows(revisions.select("key_hash", "last_updated_date"), newest_revision(src.posting_revisions).select("key_hash", "last_updated_date"))
    same_rows(pairs, lg.deposit_transactions(src))
    same_rows(flows, fl.daily_flows_snapshot(fl.FlowInputs(src)))


def leg(i, account, other=None, puid="P1", amount="-10.00"):
    return {
        "transaction_id": f"{i:016d}", "transaction_datetime": ts(f"2024-06-0{i} 10:00:00"), "transaction_amount": money(amount),
        "transfer_puid": puid, "transaction_type": "TRANSFER", "account_number": account, "account_bsb": "012001",
        "product_code": "DDA", "sub_product_code": "SAV", "transfer_destination_account_number": other,
    }


def test_late_legs_pair_and_part(spark, tmp_path):
    """A second leg pairs the first; a third that names a counterparty parts them again. Only their payment id is taken up."""
    base, store = str(tmp_path / "tables"), str(tmp_path / "store")
    write_sources(spark, base, {"deposits_classic": [leg(1, "100000001", "100000002"), leg(1, "100000009", "100000008", "P2")]})

    def after(*legs):
        if legs:
            source_frame(spark, "deposits_classic", list(legs)).coalesce(1).write.mode("append").parquet(source_path(base, "deposits_classic"))
        paired = feeds.stream_leg_pairing(spark, base, store).where("transaction_puid = 'P1'")
        return rows_of(paired, "src_account_number", "dst_account_number", "dst_product_code")

    assert after() == [("100000001", "100000002", None)]
    assert after(leg(2, "100000002", "100000001", amount="10.00")) == [
        ("100000001", "100000002", "DDA"), ("100000002", "100000001", "DDA")
    ]
    assert after(leg(3, "100000003", "100000001")) == [
        ("100000001", "100000002", None), ("100000002", "100000001", None), ("100000003", "100000001", None)
    ]
    changes = spark.read.parquet(f"{store}/pairing_changes")
    assert changes.where("transaction_puid = 'P2'").count() == 1
