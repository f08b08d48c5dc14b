SELECT * FROM ${winning_profiles:credit_profiles}
