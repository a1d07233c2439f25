"""The four fraud detection rules, the fraud report, and analyses for fraud investigations."""
