SELECT * EXCLUDE (records) FROM organization_descriptions
