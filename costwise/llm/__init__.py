"""Operators that turn raw text into training data: language, toxicity and
quality scores, near-duplicate removal, benchmark decontamination, redaction of
personal data, chat formatting, token counts and encodings, fingerprints."""
