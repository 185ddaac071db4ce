SELECT unnest(children) || '_snapshot' AS child_model, child_column, parent || '_snapshot' AS parent_model,
       parent_column
FROM (VALUES
    (['accounts', 'addresses', 'associated_parties', 'kyc_information', 'restrictions'], 'client_code', 'clients',
           'client_code'),
    (['addresses', 'restrictions', 'positions', 'trades', 'transactions'], 'account_number', 'accounts',
           'account_number'),
    (['trades'], 'other_side_account_number', 'accounts', 'account_number'),
    (['positions', 'trades', 'transactions'], 'cusip', 'securities', 'cusip')
) AS checks(children, child_column, parent, parent_column)
