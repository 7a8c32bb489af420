"""Remove users who ask to be forgotten from the master dataset and the stored views."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import functions as F

from tagpulse.operators.forget import names_user, without_users
from tagpulse.sources import tables
from tagpulse.sources.master import MasterArchive
from tagpulse.sources.snapshots import ViewStore
from tagpulse.streaming.live import USER_TOP_TAGS, USER_TOP_TAGS_DELTA_SCHEMA


def forget_users(master: MasterArchive, users: Collection[int], store: ViewStore | None = None) -> list[str]:
    """Take ``users`` out of the lines of ``master`` and out of the top tags in ``store``.

    Their posts stay, without an owner, so tag counts and the question lookup do not change.
    Streams may go on appending; run no refresh of the store at the same time. Returns the
    folders with old copies that earlier runs wrote: delete them once no reader uses them.
    """
    if not users:
        return []
    left = master.rewrite(names_user(users), lambda lines: without_users(lines, users))
    view = store.log.state().get(f"view/{USER_TOP_TAGS}") if store else None
    if view:
        listed = F.coalesce(F.col("owner_id").isin(*users), F.lit(False))
        store.publish({USER_TOP_TAGS: store.read(USER_TOP_TAGS, tables.USER_TOP_TAGS_SCHEMA).where(~listed)}, view["cutoff"])
        left.append(f"{store.root}/{view['folder']}")
        left += store.increments(USER_TOP_TAGS, USER_TOP_TAGS_DELTA_SCHEMA).rewrite(listed, lambda rows: rows.where(~listed))
    return left
