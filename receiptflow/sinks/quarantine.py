"""A standalone table of rejected messages, for batch validation of a log."""

from pyspark.sql import DataFrame

from receiptflow.schemas import POSITION_KEY, QUARANTINE_SCHEMA
from receiptflow.sinks.ledger import ChangeSet, TransactionalStore, TableSpec


class MessageQuarantine(TransactionalStore):
    """Rejected messages, deduplicated by position across redeliveries and validation runs."""

    tables = {"quarantine": TableSpec(QUARANTINE_SCHEMA)}

    def add(self, rejected: DataFrame) -> None:
        self.create()
        base = self.manifest()
        new_messages = rejected.distinct().join(
            self.messages(), POSITION_KEY, "left_anti"
        )
        self.commit(ChangeSet(append={"quarantine": new_messages}), based_on=base)

    def messages(self) -> DataFrame:
        return self.read("quarantine")
