"""Field layout of the loan/application register."""

# The 85 register fields in their fixed file order.
REGISTER_FIELDS = [
    "activity_year", "lei", "loan_type", "loan_purpose", "preapproval",
    "construction_method", "occupancy_type", "loan_amount", "action_taken",
    "state_code", "county_code", "census_tract",
    "applicant_ethnicity_1", "applicant_ethnicity_2", "applicant_ethnicity_3",
    "applicant_ethnicity_4", "applicant_ethnicity_5",
    "co_applicant_ethnicity_1", "co_applicant_ethnicity_2", "co_applicant_ethnicity_3",
    "co_applicant_ethnicity_4", "co_applicant_ethnicity_5",
    "applicant_ethnicity_observed", "co_applicant_ethnicity_observed",
    "applicant_race_1", "applicant_race_2", "applicant_race_3",
    "applicant_race_4", "applicant_race_5",
    "co_applicant_race_1", "co_applicant_race_2", "co_applicant_race_3",
    "co_applicant_race_4", "co_applicant_race_5",
    "applicant_race_observed", "co_applicant_race_observed",
    "applicant_sex", "co_applicant_sex", "applicant_sex_observed", "co_applicant_sex_observed",
    "applicant_age", "applicant_age_above_62", "co_applicant_age", "co_applicant_age_above_62",
    "income", "purchaser_type", "rate_spread", "hoepa_status", "lien_status",
    "applicant_credit_scoring_model", "co_applicant_credit_scoring_model",
    "denial_reason_1", "denial_reason_2", "denial_reason_3", "denial_reason_4",
    "total_loan_costs", "total_points_and_fees", "origination_charges",
    "discount_points", "lender_credits", "interest_rate",
    "prepayment_penalty_term", "debt_to_income_ratio", "combined_loan_to_value_ratio",
    "loan_term", "intro_rate_period", "balloon_payment", "interest_only_payment",
    "negative_amortization", "other_non_amortizing_features",
    "property_value", "manufactured_home_secured_property_type",
    "manufactured_home_land_property_interest", "total_units", "multifamily_affordable_units",
    "submission_of_application", "initially_payable_to_institution",
    "aus_1", "aus_2", "aus_3", "aus_4", "aus_5",
    "reverse_mortgage", "open_end_line_of_credit", "business_or_commercial_purpose",
]

assert len(REGISTER_FIELDS) == 85
