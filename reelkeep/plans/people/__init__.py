"""Jobs on the person table: write requests, history, replication and identities."""
