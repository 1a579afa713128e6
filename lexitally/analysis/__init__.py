"""Analyses built on word counts: vocabulary statistics, keywords, contexts, audits and sketches."""
