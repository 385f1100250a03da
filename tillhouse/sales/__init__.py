"""The ERP sales feed: processing rules, target tables and load audits."""
