"""Data dictionary. Column names have the same meaning in every table, so each is described once."""

COLUMN_COMMENTS = {
    # Keys and common columns
    "customer_id": "Registration number of the customer in the core system",
    "account_id": "Account holding",
    "card_id": "Credit card holding",
    "contract_id": "Signed loan",
    "proposal_id": "Loan application",
    "offer_id": "Campaign offer to one customer",
    "session_id": "App or web session",
    "campaign_code": "Code of the campaign in the bank's catalog",
    "bank_code": "Code of the competing bank that holds the debt",
    "period": "Unit in which a movement is stored: its day while late loads are expected, otherwise its month",
    "month": "Calendar month the row belongs to, as yyyy-MM",
    "processed_at": "When the job that wrote the row ran",
    "ingested_at": "When the raw row was loaded",
    "entry_no": "Position in the list that the row came in, from 1",
    "product": "Product that the row is about",
    "channel": "Channel through which it took place",
    "status": "Status of the customer, loan or request that the row is about",
    "amount": "Amount lent, offered or moved",
    "balance": "Balance held or still owed; null if implausible",
    "raw_balance": "Balance as delivered",
    "paid_on": "Day on which the money was paid",
    "dates_inconsistent": "The row's dates are in an impossible order",
    # Customers
    "segment": "Commercial segment: the newest segment record, else the core system's",
    "rating": "Credit rating A to D by credit score; SEM_SCORE without a score",
    "credit_score": "Newest credit score from 1 to 1000, else the core system's",
    "income": "Monthly income; null if unknown, not positive or implausible",
    "is_active": "Active in the core system or in the app",
    "early_churn": "Inactive, or neither logging in nor transacting for months",
    "customer_orphan": "The customer is not among the kept registrations",
    "deliveries": "How often the source system delivered this movement",
    "is_valid": "Settled, plausible in amount and not dated in the future",
    "tax_id_hash": "Hash of the tax number, which identifies the person",
    "full_name": "Name as registered",
    "age": "Reporting year minus birth year, else the age on file",
    "age_band": "Age band; an unknown age counts as 65+",
    "gender": "Gender as registered",
    "marital_status": "Marital status as registered",
    "occupation": "Occupation as registered",
    "education": "Level of education as registered",
    "city": "City of the newest address, else the core system's",
    "state": "State of the newest address, else the core system's",
    "region": "Region of the newest address, else the core system's",
    "income_band": "Band of the stated monthly income",
    "acquisition_channel": "Channel through which the customer was won",
    "registered_on": "Day of registration",
    "relationship_start": "Day on which the relationship with the bank began",
    "customer_status": "Status of the customer in the core system",
    "app_status": "Status of the customer's app; SEM_APP without one",
    "days_since_login": "Days from the last app login to the reporting date",
    "has_good_score": "The credit score is 650 or more",
    "has_income": "A plausible income is known",
    "customer_income_missing": "The customer stated no readable income",
    "customer_score_missing": "The customer has no credit score",
    "customer_birth_date_missing": "The customer has no readable birth date",
    "customer_state_missing": "The customer's state is unknown",
    # Accounts and cards
    "active_accounts": "Accounts with status ATIVA",
    "account_balance": "Sum of the plausible account balances",
    "valid_transactions": "Transactions that are settled, plausible and not in the future",
    "transacted": "Value of the valid transactions",
    "days_since_transaction": "Days from the last valid transaction to the reporting date",
    "active_cards": "Cards with status ATIVO",
    "cancelled_cards": "Cards with status CANCELADO",
    "total_limit": "Sum of the plausible card limits",
    "purchased": "Value of the valid card purchases",
    "worst_statement_dpd": "Longest delay on a card statement, in days",
    "card_cluster": "Pattern of card use and payment",
    "card_risk": "A statement 90 days late, or three times revolving or paying the minimum",
    # Loans
    "product_code": "Numeric product code of the accounting system",
    "subproduct": "Product family",
    "origin": "Channel family through which the business came in",
    "days_past_due": "Days in arrears",
    "dpd_bucket": "Arrears bucket; unknown and negative arrears count as non-performing",
    "prior_contracts": "Loans the customer had signed before this one",
    "is_renewal": "Renegotiated, a refinancing, or not the customer's first loan",
    "renewal_eligible": "Running, up to date, affordable and held by an active customer with a good score",
    "is_delinquent": "In arrears or with an overdue instalment",
    "is_npl": "Non-performing: the loan or one of its instalments is over 90 days late",
    "npl_balance": "Balance of non-performing loans",
    "loan_balance": "Loan balance still owed",
    "proposed_on": "Day of the application",
    "signed_on": "Day on which the loan was signed",
    "signed_year": "Year in which the loan was signed",
    "released_on": "Day on which the money was released",
    "first_due_on": "Due date of the first instalment",
    "days_to_sign": "Days from application to signing",
    "days_to_release": "Days from signing to release",
    "requested_amount": "Amount applied for",
    "released_amount": "Amount paid out",
    "term": "Length in months",
    "rate": "Monthly interest rate, as a fraction",
    "raw_rate": "Rate as delivered",
    "instalment": "Monthly annuity that repays the amount over the term",
    "commitment": "Monthly instalment as a share of income",
    "engine_score": "Score that the credit engine gave the application",
    "engine_rating": "Rating that the credit engine gave the application",
    "proposal_channel": "Channel of the application",
    "proposal_status": "Status of the application",
    "refusal_reason": "Why the application was refused",
    "is_approved": "The application was approved",
    "has_refusal_reason": "The application carries a reason for refusal",
    "is_payroll": "Repaid by deduction from salary or pension",
    "is_refinancing": "Replaces an earlier loan",
    "is_fgts_advance": "An advance on the severance fund",
    "in_active_book": "Running, with a balance above 0",
    "is_settled": "Paid off",
    "had_loan_before": "Not the customer's first loan",
    "instalments": "Number of instalments",
    "paid_instalments": "Instalments paid, on time or late",
    "overdue_instalments": "Instalments now overdue",
    "late_instalments": "Instalments overdue or paid late",
    "overdue_amount": "Amount of the instalments now overdue",
    "worst_instalment_dpd": "Longest delay on an instalment, in days",
    "total_due": "Amount of all booked instalments",
    "total_paid": "Amount paid on all instalments",
    "balance_negative": "The delivered balance was below 0 and has been removed",
    "proposal_orphan": "The application is unknown",
    "proposal_score_missing": "The application has no engine score",
    "proposal_is_future": "The application is dated after the reporting date",
    "proposal_amount_invalid": "The amount applied for is 0 or below",
    "contracts": "Signed loans of any status",
    "contracted": "Amount of those loans",
    "worst_dpd": "Deepest arrears among the customer's loans, in days",
    "credit_risk": "A loan 90 days late, or any non-performing balance",
    # Loan transfers
    "gain": "Monthly rate at the source bank minus the rate offered",
    "is_competitive": "The offer lowers the monthly rate by 1.5 points or more",
    "loss_reason": "Why a transfer request was not won",
    "ported_no": "Gap-free number of the ported contract",
    "conversion_rate": "Share of requests paid, or of sent offers that converted",
    "requested_on": "Day of the request",
    "sent_on": "Day on which the request went to the source bank",
    "answered_on": "Day on which the source bank answered",
    "payout_on": "Planned day of the payout",
    "days_to_answer": "Days that the source bank took to answer",
    "days_to_payout": "Days from request to payout",
    "source_rate": "Monthly rate at the source bank",
    "offered_rate": "Monthly rate offered",
    "remaining_term": "Months left on the debt",
    "cash_out": "Extra cash offered",
    "cash_released": "Extra cash paid out with a won transfer",
    "has_cash_out": "Extra cash was paid out",
    "decision_factor": "From 0 to 1; a low factor favours the request",
    "contract_product": "Product of the loan before the transfer",
    "contract_channel": "Channel through which that loan was sold",
    "bank_name": "Name of the source bank",
    "bank_segment": "Kind of the source bank",
    "is_digital_bank": "The source bank is a digital one",
    "is_known_bank": "The source bank is in the catalog",
    "is_paid": "Won and paid out",
    "is_in_analysis": "Not decided yet",
    "is_retained": "The source bank kept the customer",
    "is_lost_on_rate": "Lost because the rate was no better",
    "is_refused_for_risk": "Refused because the loan is 90 days late",
    "transfer_requests": "Eligible transfer requests",
    "paid_transfers": "Transfer requests won",
    "paid_balance": "Debt brought over by won transfers",
    # Campaigns and digital channels
    "next_action": "Next best commercial action for the customer",
    "expected_conversion": "Rule-based chance that the offer converts",
    "roi": "Revenue minus cost, over cost",
    "skips_stage": "The offer has no entry for the funnel stage before this one",
    "journey": "What the customer came, or should be led, to do in the app",
    "event_no": "Gap-free number of the event",
    "digital_cluster": "Pattern of app and web use",
    "campaign_name": "Name of the campaign",
    "audience": "Rule that picks the campaign's customers",
    "offered_on": "Day of the offer",
    "is_sent": "Sent, rather than held back as a control",
    "interactions": "Funnel stages recorded, repeats included",
    "is_delivered": "The offer was delivered",
    "is_opened": "The offer was opened",
    "is_clicked": "The offer was clicked",
    "is_replied": "The customer replied",
    "is_converted": "The offer converted",
    "converted_on": "Day of the conversion",
    "conversion_type": "What a conversion means for the campaign's product",
    "revenue": "Revenue of the conversions",
    "offers": "Campaign offers",
    "conversions": "Offers that converted",
    "crm_revenue": "Revenue of the offers that converted",
    "crm_cluster": "Furthest campaign stage that the customer reached",
    "device": "Device used",
    "app_version": "Version of the app used",
    "session_status": "How the session ended",
    "session_end": "Start of the session plus its duration",
    "occurred_at": "When it happened",
    "event_name": "Step of the journey",
    "event_order": "Place of that step in a journey, from 1 to 8",
    "error_no": "Gap-free number of the error; null for other events",
    "error_type": "Kind of error",
    "severity": "Severity of the error",
    "is_resolved": "The error was resolved",
    "sessions": "App and web sessions",
    "abandoned_sessions": "Sessions that the customer abandoned",
    "failed_sessions": "Sessions that ended in an error",
    # Collections
    "portfolio": "Collection portfolio by depth of arrears",
    "is_negotiation": "The contact ended in a promise to pay or a negotiated settlement",
    "contacted_overdue": "Overdue amount summed once per collection contact",
    "distinct_overdue": "Overdue amount summed once per contacted loan",
    "recovered": "Money actually received on settlements",
    "attempt_no": "Number of the attempt on its loan, from 1",
    "contacted_on": "Day of the attempt",
    "approach": "Tone or kind of the attempt",
    "contact_status": "Whether the customer was reached",
    "outcome": "What came of the attempt",
    "has_settlement": "The attempt led to the settlement that counts for the loan",
    "settlement_status": "Status of that settlement; SEM_ACORDO without one",
    "agreed_on": "Day of the agreement",
    "settled_amount": "Amount agreed in settlements",
    "settlement_instalments": "Instalments agreed in the settlement",
    "settlement_payments": "Payment entries of the settlement",
    "last_paid_on": "Day of the latest payment",
    "contacts": "Collection attempts",
    "settlements": "Settlements that count",
    "broken_settlements": "Settlements that were broken",
    "collection_cluster": "Where the customer stands in collections",
    "collection_risk": "A broken settlement, 90 days of arrears, or three attempts without contact",
    # Churn and executive views
    "churn_score": "Rule-based churn risk from 0 to 100",
    "churn_band": "Churn risk band by score",
    "retention_action": "Recommended action to keep the customer",
    "risk_class": "Overall risk of the relationship across credit, cards, collections and churn",
    "profile": "Depth of the customer's relationship with the bank",
    "churn_risk": "The churn score is 55 or more",
    "churn_critical": "The churn score is 75 or more",
    # Data-quality tables
    "check_name": "What was counted",
    "qty": "The count",
}
