"""Detection and redaction of PII: email addresses, IP addresses, card numbers and phone numbers.

`rules` matches the standard formats, which are always redacted. `candidates` generates a much larger set of
overlapping spans and extracts their format and context features, `model` classifies them with boosted trees and
calibrated thresholds, and `redaction` applies the pipeline to a DataFrame.
"""
